SELECT name, login, email, lower(trim(title, $space)) AS title, member_of
FROM review_population ANTI JOIN prepare_baseline USING (name)
