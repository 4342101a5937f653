SELECT lower(trim(full_name, $space)) AS name, lower(trim(email, $space)) AS email,
       login, title, job_role AS role, department, office, member_of, admin_member_of
FROM baseline_values
