SELECT message_id, make_timestamp(epoch_us(received_at)) AS received_at,
       CASE WHEN payload IS NULL OR payload = '' THEN 'empty'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN json_type(document, '$.sensor_data') IS DISTINCT FROM 'OBJECT' THEN 'no_reading'
            WHEN nullif(id, '') || nullif(site_id, '') || nullif(probe_id, '') IS NULL THEN 'missing_key'
            WHEN day IS NULL THEN 'bad_time'
            WHEN date IS DISTINCT FROM day THEN 'bad_date'
            WHEN value IS NULL THEN 'bad_value' END AS reason,
       payload
FROM ({{feed}})
WHERE reason IS NOT NULL
