SELECT title, lower(trim(full_name, $space)) AS name, lower(trim(email, $space)) AS email
FROM contractor_values
