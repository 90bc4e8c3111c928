status = 200 AND site_id = wanted_site
AND (NOT by_probe OR probe_id = wanted_probe)
AND (NOT by_unit OR replace(unit, 'μ', 'µ') = wanted_unit)
AND (NOT by_date OR date BETWEEN days[1] AND days[2])
