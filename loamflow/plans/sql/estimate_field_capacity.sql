WITH weather AS ({{weather}}),
drained AS (
    SELECT third.day
    FROM weather soaking
    JOIN weather second ON second.day = soaking.day + 1
    JOIN weather third ON third.day = soaking.day + 2
    WHERE soaking.rain >= 10 AND second.rain < 1 AND third.rain < 1
)
SELECT site_id, max(level) AS field_capacity, last(day ORDER BY level, day) AS measured_on,
       min(level) AS lowest_level, count(*) AS n_soakings
FROM (
    SELECT site_id, day, (quantile_disc(value, 0.5) - quantile_disc(-value, 0.5)) / 2 AS level
    FROM ({{moisture}}) JOIN drained USING (day)
    GROUP BY ALL
)
GROUP BY ALL
