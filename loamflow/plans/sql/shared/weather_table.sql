SELECT request_date AS day, weather, {{weather_columns}}
FROM (SELECT request_date, {{usable_body}} AS weather FROM weather_responses)
WHERE weather IS NOT NULL
