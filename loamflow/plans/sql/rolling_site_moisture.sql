WITH taken AS ({{moisture}}),
fortnights AS (
    SELECT days.site_id, days.date, day, value, days.date - day < 7 AS in_week
    FROM (SELECT DISTINCT site_id, day AS date FROM taken) days
    JOIN taken ON taken.site_id = days.site_id AND days.date - day BETWEEN 0 AND 13
)
SELECT site_id, date, (count(DISTINCT day) FILTER (in_week))::INTEGER AS n_days,
       count(*) FILTER (in_week) AS n_readings, avg(value) FILTER (in_week) AS moisture_mean,
       min(value) FILTER (in_week) AS moisture_min, stddev_samp(value) FILTER (in_week) AS moisture_stddev,
       avg(value) FILTER (NOT in_week) AS previous_mean
FROM fortnights
GROUP BY ALL
