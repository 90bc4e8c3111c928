SELECT *,
       CASE WHEN route IS NULL OR route NOT IN ('site', 'site_date', 'site_range', 'probe', 'probe_date',
                                                'probe_range', 'unit_date', 'unit_range') THEN 404
            WHEN wanted_site IS NULL OR (by_probe AND wanted_probe IS NULL) OR (by_unit AND wanted_unit IS NULL)
                 OR (by_date AND (days[1] IS NULL OR days[2] IS NULL)) THEN 422
            WHEN by_unit AND wanted_unit NOT IN ('°C', '%VWC', 'µS/cm') THEN 400
            ELSE 200 END AS status
FROM (
    SELECT request_id, route, site_id AS wanted_site, probe_id AS wanted_probe, replace(unit, 'μ', 'µ') AS wanted_unit,
           route NOT LIKE 'site%' AS by_probe, route LIKE 'unit%' AS by_unit, contains(route, '_') AS by_date,
           [CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001' THEN TRY_CAST(text AS DATE) END
            FOR text IN (CASE WHEN route LIKE '%date' THEN [on_date, on_date] ELSE [start_date, end_date] END)] AS days
    FROM lookup_requests
)
