SELECT site_id, probe_id, probe_measure, reading_at, max(value) AS value, min(day) AS day
FROM ({{moisture}})
WHERE {{is_sensor}}
GROUP BY site_id, probe_id, probe_measure, reading_at
