SELECT site_id, probe_id, probe_measure, min(reading_at) AS started_at, max(reading_at) AS last_dry_at,
       count(*) AS n_points, min(value) AS moisture_min, recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 3.6e9 AS hours_to_recover
FROM (
    SELECT *, min(reading_at) FILTER (value >= 12.5)
                  OVER (PARTITION BY site_id, probe_id, probe_measure ORDER BY reading_at DESC) AS recovered_at
    FROM ({{moisture_points}})
)
WHERE value < 12.5
GROUP BY site_id, probe_id, probe_measure, recovered_at
