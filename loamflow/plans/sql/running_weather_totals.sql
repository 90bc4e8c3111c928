SELECT site_id, day AS date, et0, rain, sum(et0) OVER so_far AS running_et0, sum(rain) OVER so_far AS running_rain
FROM (SELECT DISTINCT site_id, day FROM ({{readings}}) WHERE site_id IS NOT NULL AND day IS NOT NULL)
LEFT JOIN ({{weather}}) USING (day)
WINDOW so_far AS (PARTITION BY site_id ORDER BY day)
