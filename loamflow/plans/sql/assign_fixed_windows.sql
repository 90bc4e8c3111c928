SELECT id, site_id, probe_id, probe_measure, local_time,
       date_trunc('second', reading_at) AS window_start, window_start + INTERVAL 1 SECOND AS window_end
FROM ({{readings}})
