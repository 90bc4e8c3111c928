SELECT message_id, batch_id, whole.site_id, whole.local_time,
       whole.soil_moisture_depletion_rate, whole.average_soil_moisture_content,
       whole.cumulative_evapotranspiration, whole.cumulative_rainfall,
       stored.soil_moisture_depletion_rate AS stored_soil_moisture_depletion_rate,
       stored.average_soil_moisture_content AS stored_average_soil_moisture_content,
       stored.cumulative_evapotranspiration AS stored_cumulative_evapotranspiration,
       stored.cumulative_rainfall AS stored_cumulative_rainfall
FROM ({{enrich_messages}}) whole JOIN ({{enrich_in_count_batches}}) stored USING (message_id)
WHERE list_bool_or([
    (pair[1] IS NULL) <> (pair[2] IS NULL) OR abs(pair[1] - pair[2]) > 1e-7
    FOR pair IN [[whole.soil_moisture_depletion_rate, stored.soil_moisture_depletion_rate],
                 [whole.average_soil_moisture_content, stored.average_soil_moisture_content],
                 [whole.cumulative_evapotranspiration, stored.cumulative_evapotranspiration],
                 [whole.cumulative_rainfall, stored.cumulative_rainfall]]])
