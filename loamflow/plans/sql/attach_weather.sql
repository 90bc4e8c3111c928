SELECT day AS date, id, site_id, probe_id, probe_measure, local_time, temperature, rain, et0
FROM ({{readings}}) LEFT JOIN ({{weather}}) USING (day)
