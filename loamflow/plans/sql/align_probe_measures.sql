WITH taken AS (
    SELECT * FROM ({{readings}})
    WHERE value IS NOT NULL AND day IS NOT NULL AND site_id IS NOT NULL AND probe_id IS NOT NULL
),
marks AS (
    SELECT site_id, probe_id, replace(unit, 'μ', 'µ') AS unit, reading_at AS marked_at, avg(value) AS mean
    FROM taken GROUP BY ALL
)
SELECT id, m.site_id, m.probe_id, probe_measure, reading_at, value AS moisture,
       CASE WHEN t.marked_at >= reading_at - INTERVAL 24 HOUR THEN t.marked_at END AS temperature_at,
       CASE WHEN temperature_at IS NOT NULL THEN t.mean END AS soil_temperature,
       CASE WHEN s.marked_at >= reading_at - INTERVAL 24 HOUR THEN s.marked_at END AS salinity_at,
       CASE WHEN salinity_at IS NOT NULL THEN s.mean END AS soil_salinity
FROM (SELECT * FROM taken WHERE unit = '%VWC') m
ASOF LEFT JOIN (SELECT * FROM marks WHERE unit = '°C') t
    ON t.site_id = m.site_id AND t.probe_id = m.probe_id AND t.marked_at <= reading_at
ASOF LEFT JOIN (SELECT * FROM marks WHERE unit = 'µS/cm') s
    ON s.site_id = m.site_id AND s.probe_id = m.probe_id AND s.marked_at <= reading_at
