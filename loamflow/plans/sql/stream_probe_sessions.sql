WITH reports AS (
    SELECT site_id, probe_id, reading_at, count(*) AS n,
           reading_at > lag(reading_at) OVER (PARTITION BY site_id, probe_id ORDER BY reading_at)
                        + INTERVAL 36 HOUR AS after_gap
    FROM ({{feed}})
    WHERE site_id IS NOT NULL AND probe_id IS NOT NULL AND day IS NOT NULL
    GROUP BY site_id, probe_id, reading_at
)
SELECT site_id, probe_id, min(reading_at) AS started_at, max(reading_at) AS ended_at, sum(n)::BIGINT AS n_messages
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY site_id, probe_id ORDER BY reading_at) AS session
    FROM reports
)
GROUP BY site_id, probe_id, session
