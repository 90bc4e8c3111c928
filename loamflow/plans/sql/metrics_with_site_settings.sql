WITH settings AS (
    SELECT * FROM site_settings QUALIFY setting_id = max(setting_id) OVER (PARTITION BY site_id, valid_from)
)
SELECT id, r.site_id, probe_id, probe_measure, local_time, setting_id, value AS moisture,
       coalesce(field_capacity, 100) - value AS soil_moisture_deficit,
       value / nullif(coalesce(field_capacity, 100), 0) AS water_stress_index,
       temperature - coalesce(base_temperature, 12) AS gdd,
       CASE WHEN value < coalesce(dry_below, 12.5) THEN 'irrigate_now'
            WHEN value > coalesce(adequate_above, 37.5) THEN 'adequate'
            ELSE 'monitor' END AS status
FROM (SELECT * FROM ({{readings}}) LEFT JOIN ({{weather}}) USING (day) WHERE unit = '%VWC' AND value IS NOT NULL) r
ASOF LEFT JOIN settings ON settings.site_id = r.site_id AND valid_from <= day
