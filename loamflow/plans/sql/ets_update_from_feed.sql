WITH RECURSIVE
live AS (SELECT site_id, day, avg(value) AS y FROM ({{feed}}) WHERE {{is_plausible_moisture}} GROUP BY ALL),
ends AS (SELECT site_id, max(day) AS last_live_day FROM live GROUP BY ALL),
models AS (SELECT site_id, day, 0 AS n_new_days, level, trend, season FROM ({{smoothed_days}}) WHERE t = n_days),
updates AS (
    SELECT * FROM models
    UNION ALL
    SELECT site_id, day + 1, n_new_days + (y IS NOT NULL)::INTEGER, level + trend + 0.5 * e, trend + 0.01 * e,
           list_append(season[2:], season[1] + 0.1 * e)
    FROM (
        SELECT u.*, y, coalesce(y - (level + trend + season[1]), 0) AS e
        FROM updates u
        JOIN ends ON ends.site_id = u.site_id AND u.day < last_live_day
        LEFT JOIN live ON live.site_id = u.site_id AND live.day = u.day + 1
    )
)
SELECT site_id, day AS last_day, n_new_days, level, trend, level + trend + season[1] AS next_forecast
FROM updates
QUALIFY day = max(day) OVER (PARTITION BY site_id)
