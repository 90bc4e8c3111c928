SELECT site_id, day AS date, count(*) AS n_readings, count(DISTINCT probe_id) AS n_probes,
       avg(moisture) AS moisture_mean, min(moisture) AS moisture_min, max(moisture) AS moisture_max,
       count(*) FILTER (moisture < 12.5) AS n_irrigate_now, count(*) FILTER (moisture > 40) AS n_stressed,
       100 - avg(moisture) AS moisture_deficit, avg(moisture) / 100 AS water_stress_index,
       avg(value) FILTER (unit = '°C') AS soil_temperature_mean,
       avg(value) FILTER (unit IN ('µS/cm', 'μS/cm')) AS salinity_mean,
       temperature AS air_temperature, rain, et0, temperature - 12 AS gdd
FROM (SELECT *, CASE WHEN {{is_plausible_moisture}} THEN value END AS moisture FROM ({{readings}}))
LEFT JOIN ({{weather}}) USING (day)
WHERE site_id IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
