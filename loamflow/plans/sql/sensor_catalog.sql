WITH taken AS (SELECT * REPLACE (replace(unit, 'μ', 'µ') AS unit) FROM ({{readings}}) WHERE {{is_sensor}}),
sensors AS (
    SELECT site_id, probe_id, probe_measure, min(reading_at) AS first_at, max(reading_at) AS last_at,
           count(*) AS n_readings, count(value) AS n_numeric, count(DISTINCT day) AS n_days
    FROM taken GROUP BY ALL
),
units AS (
    SELECT site_id, probe_id, probe_measure, first(unit ORDER BY n DESC, unit) AS unit
    FROM (SELECT site_id, probe_id, probe_measure, unit, count(*) AS n FROM taken WHERE unit IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
),
site_names AS (
    SELECT site_id, first(site_name ORDER BY reading_at DESC, site_name) AS site_name
    FROM taken WHERE site_name IS NOT NULL GROUP BY ALL
),
probes AS (SELECT probe_id, count(DISTINCT site_id) AS n_probe_sites FROM taken GROUP BY ALL)
SELECT site_id, probe_id, probe_measure, site_name, unit, first_at, last_at, n_readings, n_numeric, n_days, n_probe_sites
FROM sensors
LEFT JOIN units USING (site_id, probe_id, probe_measure)
LEFT JOIN site_names USING (site_id)
JOIN probes USING (probe_id)
