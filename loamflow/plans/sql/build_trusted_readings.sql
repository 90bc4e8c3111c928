WITH checked AS (
    SELECT *, coalesce(id <> '' AND site_id <> '' AND probe_id <> '' AND {{is_sensor}} AND value IS NOT NULL
                       AND unit IN ('%VWC', '°C', 'µS/cm', 'μS/cm')
                       AND (unit <> '%VWC' OR value BETWEEN 0 AND 100), false) AS is_valid
    FROM (SELECT *, {{typed_columns}} FROM ({{upsert_live_readings}}))
),
ranked AS (
    SELECT *, is_valid AND 1 = row_number() OVER (
        PARTITION BY is_valid, site_id, probe_id, probe_measure, reading_at
        ORDER BY message_id DESC NULLS LAST, value DESC, id, local_time, site_name NULLS FIRST, soil_value, unit,
                 json_featuretype NULLS FIRST) AS is_first
    FROM checked
),
centered AS (
    SELECT *, abs(value - median(value) OVER sensor) AS distance,
           row_number() OVER (sensor ORDER BY reading_at)
           - row_number() OVER (PARTITION BY is_first, site_id, probe_id, probe_measure, value ORDER BY reading_at) AS run
    FROM ranked
    WINDOW sensor AS (PARTITION BY is_first, site_id, probe_id, probe_measure)
)
SELECT {{reading_fields}}, message_id, value, reading_at,
       CASE WHEN NOT is_valid THEN 'invalid'
            WHEN NOT is_first THEN 'duplicate'
            WHEN count(*) OVER sensor >= 20 AND distance / nullif(median(distance) OVER sensor, 0) > 10.000001
                THEN 'outlier'
            WHEN count(*) OVER same >= 6 AND max(reading_at) OVER same >= min(reading_at) OVER same + INTERVAL 72 HOUR
                THEN 'stuck'
            ELSE 'trusted' END AS verdict
FROM centered
WINDOW sensor AS (PARTITION BY is_first, site_id, probe_id, probe_measure),
       same AS (PARTITION BY is_first, site_id, probe_id, probe_measure, value, run)
