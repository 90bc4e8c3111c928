SELECT site_id, date, count(*) AS n_lines, count(DISTINCT id) AS n_ids,
       count(*) - count(soil_value) AS n_null_values, count(weather) AS n_with_weather
FROM ({{envelopes}})
GROUP BY ALL
