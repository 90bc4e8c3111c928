WITH reports AS (
    SELECT DISTINCT site_id, probe_id, reading_at AS last_seen_at
    FROM ({{readings}})
    WHERE site_id IS NOT NULL AND probe_id IS NOT NULL AND day IS NOT NULL
)
SELECT *, lead(last_seen_at) OVER (PARTITION BY site_id, probe_id ORDER BY last_seen_at) AS resumed_at,
       (epoch_us(coalesce(resumed_at, max(last_seen_at) OVER ())) - epoch_us(last_seen_at)) / 3.6e9 AS silent_hours
FROM reports
QUALIFY silent_hours > 36
