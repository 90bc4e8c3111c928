SELECT *, {{typed_columns}} FROM soil_readings
