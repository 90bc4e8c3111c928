{{ranked_sensor_table}}
WHERE site_id = '5000' AND date BETWEEN '2024-04-06' AND '2024-04-12'
QUALIFY row_rank <= 30
