WITH seasons AS (
    SELECT site_id, list(DISTINCT day) AS days, min(day) AS first_day, max(day) AS last_day
    FROM ({{readings}})
    WHERE site_id IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, day AS date, list_contains(days, day) AS has_readings, temperature - 12 AS gdd,
       sum(CASE WHEN gdd > 0 THEN gdd ELSE 0 END) OVER so_far AS accumulated_gdd,
       (count(*) FILTER (temperature IS NULL) OVER so_far)::INTEGER AS n_unknown_days
FROM (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INTEGER AS day FROM seasons)
LEFT JOIN ({{weather}}) USING (day)
WINDOW so_far AS (PARTITION BY site_id ORDER BY day)
