SELECT site_id, probe_id, probe_measure, reading_at, message_id, value AS moisture, {{status}} AS status,
       count(*) OVER sensor AS n_messages
FROM ({{feed}})
WHERE {{is_plausible_moisture}} AND {{is_sensor}}
WINDOW sensor AS (PARTITION BY site_id, probe_id, probe_measure)
QUALIFY row_number() OVER (sensor ORDER BY reading_at DESC, message_id DESC) = 1
