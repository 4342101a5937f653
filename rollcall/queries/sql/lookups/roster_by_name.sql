SELECT * FROM prepare_hr ORDER BY name NULLS LAST
