WITH means AS (SELECT site_id, day, avg(value) AS mean FROM ({{moisture}}) GROUP BY ALL),
causes AS (UNPIVOT ({{weather}}) ON rain, et0, temperature INTO NAME variable VALUE x),
pairs AS (
    SELECT today.site_id, variable, (today.day - causes.day)::INTEGER AS lag_days, x, today.mean - yesterday.mean AS y
    FROM means today
    JOIN means yesterday ON yesterday.site_id = today.site_id AND yesterday.day = today.day - 1
    JOIN causes ON causes.day BETWEEN today.day - 3 AND today.day
)
SELECT site_id, variable, lag_days, count(*) AS n_pairs,
       CASE WHEN n_pairs >= 3 AND least(max(x) - min(x), max(y) - min(y)) >= 1e-9 THEN corr(y, x) END AS correlation,
       CASE WHEN correlation IS NOT NULL THEN regr_slope(y, x) END AS slope
FROM pairs
GROUP BY site_id, variable, lag_days
