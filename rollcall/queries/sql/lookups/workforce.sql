SELECT name, email, title, department FROM prepare_hr
UNION ALL BY NAME
SELECT * FROM prepare_contractors
