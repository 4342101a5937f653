SELECT b.role, l.name, l.email, b.login, b.title, b.department, b.office
FROM link_accounts l JOIN prepare_baseline b ON l.email = b.email
WHERE l.login IS NULL
