SELECT id, site_id, probe_id, probe_measure, local_time, rule, observed, threshold
FROM ({{readings}}), {{breaches}}
WHERE unit = '%VWC'
