-- Each message with its reading and its weather document.
SELECT *, {{typed_columns}},
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
            THEN TRY_CAST(date_text AS DATE) END AS date
FROM (
    SELECT *,
           document ->> '$.sensor_data.id' AS id,
           document ->> '$.sensor_data.local_time' AS local_time,
           document ->> '$.sensor_data.site_name' AS site_name,
           document ->> '$.sensor_data.site_id' AS site_id,
           document ->> '$.sensor_data.probe_id' AS probe_id,
           document ->> '$.sensor_data.probe_measure' AS probe_measure,
           document ->> '$.sensor_data.soil_value' AS soil_value,
           document ->> '$.sensor_data.unit' AS unit,
           document ->> '$.sensor_data.json_featuretype' AS json_featuretype,
           document ->> '$.sensor_data.date' AS date_text,
           document ->> '$.sensor_data.time' AS time,
           document -> '$.weather_data' AS weather
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM sensor_messages)
)
