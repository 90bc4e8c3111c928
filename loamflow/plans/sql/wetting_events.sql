WITH steps AS (
    SELECT site_id, probe_id, probe_measure, lag(reading_at) OVER in_time AS before_at, reading_at AS after_at,
           lag(value) OVER in_time AS moisture_before, value AS moisture_after, value - moisture_before AS rise,
           CASE WHEN rain >= 1 OR lag(rain) OVER in_time >= 1 THEN 'rain'
                WHEN rain + lag(rain) OVER in_time IS NULL THEN 'unknown'
                ELSE 'irrigation' END AS cause
    FROM ({{moisture_points}}) LEFT JOIN ({{weather}}) USING (day)
    WINDOW in_time AS (PARTITION BY site_id, probe_id, probe_measure ORDER BY reading_at)
)
SELECT * FROM steps WHERE rise >= 5 AND after_at <= before_at + INTERVAL 36 HOUR
