WITH daily AS (
    SELECT site_id, probe_id, probe_measure, day, median(value) AS y
    FROM ({{readings}})
    WHERE unit IN ('µS/cm', 'μS/cm') AND value IS NOT NULL AND {{is_sensor}}
    GROUP BY ALL
),
slopes AS (
    SELECT site_id, probe_id, probe_measure, median((b.y - a.y) / (b.day - a.day)) AS slope_per_day
    FROM daily a JOIN daily b USING (site_id, probe_id, probe_measure)
    WHERE a.day < b.day
    GROUP BY ALL
)
SELECT site_id, probe_id, probe_measure, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS n_days,
       median(y) AS salinity_median, slope_per_day
FROM daily LEFT JOIN slopes USING (site_id, probe_id, probe_measure)
GROUP BY ALL
