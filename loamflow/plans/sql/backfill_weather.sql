WITH refetched AS (
    SELECT *
    FROM (SELECT fetch_id, day, {{weather_columns}}
          FROM (SELECT fetch_id, request_date AS day, {{usable_body}} AS weather FROM weather_refetches))
    WHERE daily_temperature_2m_mean + daily_precipitation_sum + daily_et0_fao_evapotranspiration IS NOT NULL
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY day)
),
stored AS (
    SELECT *, CASE WHEN site_id IS NOT NULL THEN count(*) OVER (PARTITION BY site_id, local_time) END AS n_rows
    FROM ({{readings}}) LEFT JOIN ({{weather}}) USING (day)
)
SELECT id, site_id, probe_id, probe_measure, local_time, day AS date,
       CASE WHEN temperature + rain + et0 IS NULL THEN 'filled' ELSE 'revised' END AS change,
       daily_temperature_2m_mean, daily_precipitation_sum, daily_et0_fao_evapotranspiration,
       daily_temperature_2m_mean - 12 AS gdd,
       daily_et0_fao_evapotranspiration * n_rows AS cumulative_evapotranspiration,
       daily_precipitation_sum * n_rows AS cumulative_rainfall
FROM stored JOIN refetched USING (day)
WHERE temperature IS DISTINCT FROM daily_temperature_2m_mean
   OR rain IS DISTINCT FROM daily_precipitation_sum
   OR et0 IS DISTINCT FROM daily_et0_fao_evapotranspiration
