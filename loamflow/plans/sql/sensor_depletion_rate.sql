SELECT *, moisture - lag(moisture) OVER in_time AS depletion,
       (epoch_us(reading_at) - epoch_us(lag(reading_at) OVER in_time)) / 3.6e9 AS hours_elapsed,
       24 * depletion / hours_elapsed AS depletion_per_day
FROM (
    SELECT site_id, probe_id, probe_measure, reading_at, max(value) AS moisture
    FROM ({{readings}})
    WHERE unit = '%VWC' AND value IS NOT NULL AND {{is_sensor}}
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY site_id, probe_id, probe_measure ORDER BY reading_at)
