WITH means AS (
    SELECT [site_id, probe_id, probe_measure] AS sensor, day, count(*) AS n, avg(value) AS y
    FROM ({{moisture}})
    WHERE {{is_sensor}}
    GROUP BY ALL
),
calendar AS (
    SELECT sensor, first_day + unnest(range(last_day - first_day + 1))::INTEGER AS date
    FROM (SELECT sensor, min(day) AS first_day, max(day) AS last_day FROM means GROUP BY ALL)
)
SELECT c.sensor[1] AS site_id, c.sensor[2] AS probe_id, c.sensor[3] AS probe_measure, date,
       CASE WHEN a.day = date THEN a.n ELSE 0 END AS n_readings,
       CASE WHEN a.day = date THEN a.y ELSE a.y + (b.y - a.y) * (date - a.day) / (b.day - a.day) END AS moisture,
       greatest(b.day - a.day - 1, 0)::INTEGER AS gap_days
FROM calendar c
ASOF JOIN means a ON a.sensor = c.sensor AND a.day <= date
ASOF JOIN means b ON b.sensor = c.sensor AND b.day >= date
