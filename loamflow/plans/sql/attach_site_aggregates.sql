SELECT message_id, site_id, local_time, id, soil_value, unit,
       average_soil_moisture_content, cumulative_evapotranspiration, cumulative_rainfall
FROM ({{feed}}) LEFT JOIN ({{site_aggregates}}) USING (site_id, local_time)
