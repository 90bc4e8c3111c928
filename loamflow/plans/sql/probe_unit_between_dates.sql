{{ranked_sensor_table}}
WHERE site_id = '5000' AND probe_id = '1000001' AND unit IN ('µS/cm', 'μS/cm')
  AND date BETWEEN '2024-04-07' AND '2024-04-13'
QUALIFY row_rank <= 30
