SELECT day, daily_temperature_2m_mean AS temperature, daily_precipitation_sum AS rain,
       daily_et0_fao_evapotranspiration AS et0
FROM ({{weather_table}})
