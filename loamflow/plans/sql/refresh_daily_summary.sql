SELECT site_id, day AS date, replace(unit, 'μ', 'µ') AS unit, count(*) AS n_readings,
       min(value) AS value_min, max(value) AS value_max, avg(value) AS value_mean,
       count(DISTINCT received_date)::INTEGER AS n_loads, max(received_date) AS last_load
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_date FROM ({{feed}}))
WHERE site_id IS NOT NULL AND unit IS NOT NULL AND day IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
