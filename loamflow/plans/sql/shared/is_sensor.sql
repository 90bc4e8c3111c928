site_id IS NOT NULL AND probe_id IS NOT NULL AND probe_measure IS NOT NULL AND day IS NOT NULL
