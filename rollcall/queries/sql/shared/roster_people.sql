SELECT name,
       min(nullif(lower(trim(supervisor, $space)), name)) AS supervisor,
       min(lower(trim(department, $space))) AS department,
       min(lower(trim(office, $space))) AS office
FROM prepare_hr
WHERE name IS NOT NULL
GROUP BY name
