SELECT {{reading_fields}}, value, reading_at, day AS date, faults = '' AS accepted, nullif(faults, '') AS reasons
FROM (
    SELECT *, concat_ws(',',
        CASE WHEN id IS NULL OR id = '' THEN 'missing_id' END,
        CASE WHEN site_id IS NULL OR site_id = '' THEN 'missing_site' END,
        CASE WHEN probe_id IS NULL OR probe_id = '' THEN 'missing_probe' END,
        CASE WHEN day IS NULL THEN 'bad_time' END,
        CASE WHEN value IS NULL THEN 'bad_value' END,
        CASE WHEN unit IS NULL OR unit NOT IN ('%VWC', '°C', 'µS/cm', 'μS/cm') THEN 'unknown_unit' END,
        CASE WHEN unit = '%VWC' AND (value < 0 OR value > 100) THEN 'out_of_range' END) AS faults
    FROM ({{readings}})
)
