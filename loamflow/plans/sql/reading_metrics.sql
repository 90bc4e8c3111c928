SELECT message_id, site_id, local_time, id, soil_value, unit,
       soil_moisture_content, soil_salinity, soil_moisture_deficit, gdd, water_stress_index
FROM ({{enrich_messages}})
