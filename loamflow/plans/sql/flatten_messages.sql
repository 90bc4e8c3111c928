SELECT message_id, {{reading_fields}}, date, time, {{weather_columns}} FROM ({{feed}})
