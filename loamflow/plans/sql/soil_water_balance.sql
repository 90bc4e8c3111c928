WITH RECURSIVE
weather AS ({{weather}}),
balance AS (
    SELECT site_id, min(day) AS date, max(day) AS last_day, first(value ORDER BY day, value DESC) AS storage_mm,
           0::DOUBLE AS irrigation_mm
    FROM ({{moisture}})
    GROUP BY site_id
    UNION ALL
    SELECT site_id, date + 1, last_day, CASE WHEN x < 12.5 THEN 37.5 ELSE x END, CASE WHEN x < 12.5 THEN 37.5 - x ELSE 0 END
    FROM (SELECT *, least(round(storage_mm + coalesce(rain, 0) - coalesce(et0, 0), 6), 100) AS x
          FROM balance LEFT JOIN weather ON day = date + 1
          WHERE date < last_day)
)
SELECT * EXCLUDE (last_day), sum(irrigation_mm) OVER (PARTITION BY site_id ORDER BY date) AS total_irrigation_mm
FROM balance
