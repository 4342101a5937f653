SELECT login, name, email FROM prepare_baseline
WHERE name IS NOT NULL AND email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email ORDER BY name, login NULLS FIRST) = 1
