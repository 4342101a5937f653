SELECT DISTINCT r.name, r.email AS hr_email, a.login AS lost_login
FROM (SELECT name, email FROM prepare_hr EXCEPT SELECT name, email FROM corrected_roster) r
LEFT JOIN prepare_accounts a ON a.email = r.email AND a.login IS NOT NULL
