SELECT day AS date, (day IS NOT NULL)::BIGINT AS n_requests, status_code, body, n_messages,
       CASE WHEN ({{usable_body}}) IS NULL THEN 0 ELSE n_messages END AS n_with_weather, temperature, rain, et0
FROM (SELECT day, count(*) AS n_messages FROM ({{readings}}) GROUP BY day)
LEFT JOIN ({{weather}}) USING (day)
LEFT JOIN weather_responses ON request_date = day
