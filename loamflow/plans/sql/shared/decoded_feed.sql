SELECT *, {{weather_columns}} FROM ({{feed}})
