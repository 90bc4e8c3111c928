id, local_time, site_name, site_id, probe_id, probe_measure, soil_value, unit, json_featuretype
