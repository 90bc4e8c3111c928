SELECT message_id, site_id, local_time, id, soil_value, unit, soil_moisture_depletion_rate FROM ({{enrich_messages}})
