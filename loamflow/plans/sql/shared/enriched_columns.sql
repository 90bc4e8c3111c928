-- The 35 columns of an enriched row, given the windows `in_site` and `at_time`.
site_id, local_time, site_name, id, probe_id, probe_measure, soil_value, unit, json_featuretype, date, time,
latitude, longitude, generationtime_ms, utc_offset_seconds, timezone, timezone_abbreviation, elevation,
COLUMNS('^daily_'),
CASE WHEN unit = '%VWC' THEN value END AS soil_moisture_content,
CASE WHEN unit IN ('µS/cm', 'μS/cm') THEN value END AS soil_salinity,
100 - value AS soil_moisture_deficit,
daily_temperature_2m_mean - 12 AS gdd,
value / 100 AS water_stress_index,
value - lag(value, 1, 0) OVER in_site AS soil_moisture_depletion_rate,
CASE WHEN site_id || local_time IS NOT NULL THEN avg(value) OVER at_time END AS average_soil_moisture_content,
CASE WHEN site_id || local_time IS NOT NULL
     THEN sum(daily_et0_fao_evapotranspiration) OVER at_time END AS cumulative_evapotranspiration,
CASE WHEN site_id || local_time IS NOT NULL THEN sum(daily_precipitation_sum) OVER at_time END AS cumulative_rainfall
