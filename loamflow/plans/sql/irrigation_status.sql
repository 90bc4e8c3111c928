SELECT id, site_id, probe_id, probe_measure, local_time,
       CASE WHEN unit = '%VWC' THEN value END AS soil_moisture_content,
       CASE WHEN unit = '%VWC' THEN {{status}} END AS status
FROM ({{readings}})
