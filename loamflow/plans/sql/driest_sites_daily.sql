SELECT date, (row_number() OVER (PARTITION BY date ORDER BY moisture_median, site_id))::INTEGER AS dry_rank,
       site_id, n_readings, moisture_median, moisture_median < 12.5 AS needs_irrigation
FROM (
    SELECT site_id, day AS date, count(*) AS n_readings, list_sort(list(value))[(count(*) + 1) // 2] AS moisture_median
    FROM ({{moisture}})
    GROUP BY site_id, day
)
QUALIFY dry_rank <= 10
