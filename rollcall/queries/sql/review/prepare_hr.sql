SELECT nullif(lower(trim(concat_ws(' ', first_name, last_name), $space)), '') AS name,
       first_name, last_name, lower(trim(email, $space)) AS email,
       title, supervisor, department, functional_area, office
FROM roster_values
