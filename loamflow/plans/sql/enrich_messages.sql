SELECT message_id, {{enriched_columns}}
FROM ({{decoded_feed}})
WINDOW in_site AS (PARTITION BY site_id ORDER BY local_time NULLS FIRST, id NULLS FIRST, message_id),
       at_time AS (PARTITION BY site_id, local_time)
