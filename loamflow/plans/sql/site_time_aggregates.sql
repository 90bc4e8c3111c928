SELECT site_id, local_time, count(*) AS n_readings, avg(value) AS average_soil_moisture_content,
       avg(value) FILTER (unit = '%VWC') AS moisture_mean,
       sum(et0) AS cumulative_evapotranspiration, sum(rain) AS cumulative_rainfall
FROM ({{readings}}) LEFT JOIN ({{weather}}) USING (day)
WHERE site_id IS NOT NULL AND local_time IS NOT NULL
GROUP BY ALL
