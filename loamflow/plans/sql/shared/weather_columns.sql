-- The declared fields of the JSON document `weather`. A number in quotes is not a number.
TRY_CAST((weather -> 'latitude')::VARCHAR AS DOUBLE) AS latitude,
TRY_CAST((weather -> 'longitude')::VARCHAR AS DOUBLE) AS longitude,
TRY_CAST((weather -> 'generationtime_ms')::VARCHAR AS DOUBLE) AS generationtime_ms,
TRY_CAST(regexp_extract((weather -> 'utc_offset_seconds')::VARCHAR, '^-?\d+$') AS INTEGER) AS utc_offset_seconds,
weather ->> 'timezone' AS timezone,
weather ->> 'timezone_abbreviation' AS timezone_abbreviation,
TRY_CAST((weather -> 'elevation')::VARCHAR AS DOUBLE) AS elevation,
weather ->> '$.daily_units.time' AS daily_units_time,
weather ->> '$.daily_units.temperature_2m_mean' AS daily_units_temperature_2m_mean,
weather ->> '$.daily_units.precipitation_sum' AS daily_units_precipitation_sum,
weather ->> '$.daily_units.et0_fao_evapotranspiration' AS daily_units_et0_fao_evapotranspiration,
weather ->> '$.daily.time' AS daily_time,
TRY_CAST((weather -> '$.daily.temperature_2m_mean[0]')::VARCHAR AS DOUBLE) AS daily_temperature_2m_mean,
TRY_CAST((weather -> '$.daily.precipitation_sum[0]')::VARCHAR AS DOUBLE) AS daily_precipitation_sum,
TRY_CAST((weather -> '$.daily.et0_fao_evapotranspiration[0]')::VARCHAR AS DOUBLE) AS daily_et0_fao_evapotranspiration
