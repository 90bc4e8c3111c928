SELECT *, CASE WHEN id IS NOT NULL THEN count(*) OVER (PARTITION BY id) END AS n_versions
FROM (SELECT {{reading_fields}}, count(*) AS n_copies FROM soil_readings GROUP BY ALL)
