SELECT site_id, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS n_readings,
       avg(value) AS moisture_mean, min(value) AS moisture_min, max(value) AS moisture_max,
       count(*) FILTER (value < 12.5) AS n_irrigate_now
FROM (
    SELECT *, reading_at::DATE + to_hours(hour(reading_at) // 6 * 6 - unnest([0, 6, 12, 18])) AS window_start
    FROM ({{feed}})
    WHERE {{is_plausible_moisture}}
)
GROUP BY ALL
