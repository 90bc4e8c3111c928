{{ranked_sensor_table}}
WHERE site_id = '5000' AND probe_id = '1000001' AND unit = '°C' AND date = '2024-04-07'
QUALIFY row_rank <= 30
