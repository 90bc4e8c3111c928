SELECT id, site_id, probe_id, probe_measure, local_time, value, sensor_median,
       median(abs(value - sensor_median)) OVER sensor AS sensor_mad,
       abs(value - sensor_median) / nullif(sensor_mad, 0) AS score
FROM (
    SELECT *, median(value) OVER (PARTITION BY site_id, probe_id, probe_measure) AS sensor_median
    FROM ({{readings}})
    WHERE value IS NOT NULL AND {{is_sensor}}
)
WINDOW sensor AS (PARTITION BY site_id, probe_id, probe_measure)
QUALIFY count(*) OVER sensor >= 20 AND score > 10.000001
