unit = '%VWC' AND value BETWEEN 0 AND 100 AND site_id IS NOT NULL AND day IS NOT NULL
