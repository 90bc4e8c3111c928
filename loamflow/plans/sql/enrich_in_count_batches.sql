SELECT message_id, batch_id, {{enriched_columns}}
FROM (SELECT *, (row_number() OVER (ORDER BY message_id) - 1) // 1000 AS batch_id FROM ({{decoded_feed}}))
WINDOW in_site AS (PARTITION BY batch_id, site_id ORDER BY local_time NULLS FIRST, id NULLS FIRST, message_id),
       at_time AS (PARTITION BY batch_id, site_id, local_time)
