WITH RECURSIVE
alerts AS (
    SELECT message_id, site_id, CASE WHEN value < 12.5 THEN 'irrigate_now' ELSE 'water_stress' END AS rule,
           make_timestamp(epoch_us(received_at)) AS received_at, probe_id, value AS moisture,
           row_number() OVER (PARTITION BY site_id, rule ORDER BY message_id) AS place
    FROM ({{feed}})
    WHERE site_id IS NOT NULL AND unit = '%VWC' AND (value < 12.5 OR value > 40)
),
sent AS (
    SELECT *, 0::BIGINT AS n_suppressed FROM alerts WHERE place = 1
    UNION ALL
    SELECT alerts.*, alerts.place - sent.place - 1
    FROM sent JOIN alerts USING (site_id, rule)
    WHERE alerts.place > sent.place AND alerts.received_at >= sent.received_at + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY site_id, rule ORDER BY alerts.place) = 1
)
SELECT * EXCLUDE (place) FROM sent
