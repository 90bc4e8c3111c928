SELECT id, site_id, probe_id, probe_measure, local_time,
       value / 100 AS water_stress_index, water_stress_index > 0.4 AS is_stressed
FROM ({{readings}})
WHERE unit = '%VWC'
