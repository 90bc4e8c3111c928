SELECT id, site_id, probe_id, probe_measure, local_time, date::VARCHAR AS date, time FROM ({{envelopes}})
