WITH refetched AS (
    SELECT day, count(*) AS n,
           count(daily_temperature_2m_mean + daily_precipitation_sum + daily_et0_fao_evapotranspiration) AS n_complete
    FROM (SELECT day, {{weather_columns}}
          FROM (SELECT request_date AS day, {{usable_body}} AS weather FROM weather_refetches))
    GROUP BY ALL
)
SELECT day AS date,
       CASE WHEN request_date IS NULL THEN 'never_asked'
            WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code <> 200 THEN 'refused'
            WHEN {{usable_body}} IS NULL THEN 'unreadable'
            ELSE 'incomplete' END AS problem,
       n_readings, coalesce(n, 0) AS n_refetches
FROM (SELECT day, count(*) AS n_readings FROM ({{readings}}) WHERE day IS NOT NULL GROUP BY ALL)
LEFT JOIN ({{weather}}) USING (day)
LEFT JOIN refetched USING (day)
LEFT JOIN weather_responses ON request_date = day
WHERE temperature + rain + et0 IS NULL AND coalesce(n_complete, 0) = 0
