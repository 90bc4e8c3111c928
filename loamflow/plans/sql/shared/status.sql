CASE WHEN value < 12.5 THEN 'irrigate_now' WHEN value > 37.5 THEN 'adequate' WHEN value IS NOT NULL THEN 'monitor' END
