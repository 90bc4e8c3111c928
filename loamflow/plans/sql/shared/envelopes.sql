-- Each archived reading with its wall clock and its day's weather.
SELECT *, day AS date,
       CASE WHEN day IS NOT NULL THEN
           replace(strftime(day + regexp_extract(local_time[12:], '^[0-9:.]+')::TIME, '%H:%M:%S.%f'), '.000000', '')
       END AS time
FROM ({{readings}}) LEFT JOIN ({{weather_table}}) USING (day)
