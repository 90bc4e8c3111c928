SELECT day AS date, weather IS NOT NULL AS has_weather, * EXCLUDE (day, weather)
FROM (SELECT DISTINCT day FROM ({{readings}}) WHERE day IS NOT NULL) LEFT JOIN ({{weather_table}}) USING (day)
