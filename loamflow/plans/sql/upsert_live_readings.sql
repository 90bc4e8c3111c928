WITH source AS (
    SELECT * FROM ({{feed}}) WHERE id IS NOT NULL QUALIFY message_id = max(message_id) OVER (PARTITION BY id)
)
SELECT {{reading_fields}},
       CASE WHEN id IN (SELECT id FROM soil_readings) THEN 'updated' ELSE 'inserted' END AS action, message_id
FROM source
UNION ALL
SELECT {{reading_fields}}, 'kept', NULL FROM soil_readings ANTI JOIN source USING (id)
