SELECT site_id, local_time, avg(value) AS average_soil_moisture_content,
       sum(daily_et0_fao_evapotranspiration) AS cumulative_evapotranspiration,
       sum(daily_precipitation_sum) AS cumulative_rainfall
FROM ({{decoded_feed}})
WHERE site_id IS NOT NULL AND local_time IS NOT NULL
GROUP BY ALL
