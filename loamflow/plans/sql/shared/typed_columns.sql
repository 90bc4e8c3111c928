-- The number, day and instant of a raw reading.
CASE WHEN regexp_full_match(soil_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND isfinite(TRY_CAST(trim(soil_value) AS DOUBLE))
     THEN TRY_CAST(trim(soil_value) AS DOUBLE) END AS value,
CASE WHEN regexp_full_match(local_time, '\d{4}-\d\d-\d\d[T ]\d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?')
          AND local_time[:4] > '0000' AND local_time[12:13] < '24'
          AND regexp_extract(local_time, '[+-](\d\d:\d\d)$', 1) <= '18:00'
     THEN TRY_CAST(local_time[:10] AS DATE) END AS day,
day + TRY_CAST(regexp_extract(local_time[12:], '^[0-9:.]+') AS TIME)
    - to_minutes(coalesce(
          CASE local_time[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 END
          * (60 * TRY_CAST(local_time[-5:-4] AS INTEGER) + TRY_CAST(local_time[-2:] AS INTEGER)), 0)) AS reading_at
