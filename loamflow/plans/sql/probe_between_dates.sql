{{ranked_sensor_table}}
WHERE site_id = '5000' AND probe_id = '1000001' AND date BETWEEN '2024-04-08' AND '2024-04-21'
QUALIFY row_rank <= 30
