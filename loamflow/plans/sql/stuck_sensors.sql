SELECT site_id, probe_id, probe_measure, min(reading_at) AS started_at, max(reading_at) AS ended_at, value,
       count(*) AS n_points
FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, probe_id, probe_measure ORDER BY reading_at)
              - row_number() OVER (PARTITION BY site_id, probe_id, probe_measure, value ORDER BY reading_at) AS run
    FROM (SELECT site_id, probe_id, probe_measure, reading_at, max(value) AS value
          FROM ({{readings}})
          WHERE value IS NOT NULL AND {{is_sensor}}
          GROUP BY ALL)
)
GROUP BY site_id, probe_id, probe_measure, value, run
HAVING n_points >= 6 AND ended_at >= started_at + INTERVAL 72 HOUR
