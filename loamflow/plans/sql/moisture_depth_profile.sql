SELECT *, (moisture_mean - lag(moisture_mean) OVER downwards)
          / (depth_cm - lag(depth_cm) OVER downwards) AS gradient_per_cm
FROM (
    SELECT site_id, day AS date,
           TRY_CAST(regexp_extract(probe_measure, '(^|\D)(\d{1,3}) ?[cC][mM]', 2) AS INTEGER) AS depth_cm,
           count(*) AS n_readings, avg(value) AS moisture_mean
    FROM ({{moisture}})
    WHERE depth_cm IS NOT NULL
    GROUP BY ALL
)
WINDOW downwards AS (PARTITION BY site_id, date ORDER BY depth_cm)
