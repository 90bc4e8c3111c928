SELECT site_id, day AS date, count(*) AS n_readings, avg(value) AS moisture_mean, stddev_samp(value) AS moisture_stddev
FROM ({{readings}})
WHERE unit = '%VWC' AND value IS NOT NULL AND day IS NOT NULL AND site_id IS NOT NULL
GROUP BY ALL
