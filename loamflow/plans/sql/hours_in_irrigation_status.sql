WITH held AS (
    SELECT *, lead(reading_at) OVER (PARTITION BY site_id, probe_id, probe_measure ORDER BY reading_at) AS next_at
    FROM ({{moisture_points}})
    QUALIFY next_at IS NOT NULL
),
pieces AS (
    SELECT *, epoch_us(least(next_at, reading_at + INTERVAL 24 HOUR, (utc_date + 1)::TIMESTAMP))
              - epoch_us(greatest(reading_at, utc_date::TIMESTAMP)) AS micros
    FROM (SELECT *, unnest([reading_at::DATE, reading_at::DATE + 1]) AS utc_date FROM held)
)
SELECT site_id, utc_date, {{status}} AS status, sum(micros) / 3.6e9 AS sensor_hours,
       count(DISTINCT (probe_id, probe_measure)) AS n_sensors
FROM pieces
WHERE micros > 0
GROUP BY ALL
