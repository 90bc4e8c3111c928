SELECT ['site_month', 'site', 'month', 'all'][grouping(site_id, month) + 1] AS grain, site_id, month,
       count(*) AS n_readings, count(DISTINCT probe_id) AS n_probes, avg(value) AS moisture_mean,
       avg((value < 12.5)::INTEGER) AS share_irrigate_now,
       avg((value BETWEEN 12.5 AND 37.5)::INTEGER) AS share_monitor,
       avg((value > 37.5)::INTEGER) AS share_adequate
FROM (SELECT *, date_trunc('month', day)::DATE AS month FROM ({{moisture}}))
GROUP BY CUBE (site_id, month)
HAVING count(*) > 0
