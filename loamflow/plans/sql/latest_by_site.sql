{{ranked_sensor_table}}
WHERE site_id = '5000'
QUALIFY row_rank <= 30
