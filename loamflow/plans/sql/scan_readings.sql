SELECT {{reading_fields}} FROM soil_readings
