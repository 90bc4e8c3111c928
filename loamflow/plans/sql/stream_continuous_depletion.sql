WITH arrivals AS (
    SELECT message_id, site_id, probe_id, probe_measure, reading_at, value AS moisture,
           CASE WHEN reading_at < max(reading_at) OVER earlier THEN 'late'
                WHEN reading_at = max(reading_at) OVER earlier THEN 'repeat'
                ELSE 'new' END AS arrival
    FROM ({{feed}})
    WHERE unit = '%VWC' AND value IS NOT NULL AND {{is_sensor}}
    WINDOW earlier AS (PARTITION BY site_id, probe_id, probe_measure ORDER BY message_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN arrival = 'new' THEN moisture - lag(moisture) OVER alike END AS depletion,
       CASE WHEN arrival = 'new'
            THEN (epoch_us(reading_at) - epoch_us(lag(reading_at) OVER alike)) / 3.6e9 END AS hours_elapsed
FROM arrivals
WINDOW alike AS (PARTITION BY site_id, probe_id, probe_measure, arrival ORDER BY message_id)
