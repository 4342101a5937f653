SELECT DISTINCT lower(trim(title, $space)) AS title FROM prepare_baseline WHERE title IS NOT NULL
