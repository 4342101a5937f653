SELECT m.name, m.login, m.email, m.title, a.password_never_expires, a.password_last_set,
       DATE '2024-02-01' - a.password_last_set::DATE AS days_since_password_change
FROM prepare_accounts a JOIN access_master m ON a.login = m.login
WHERE a.last_logon IS NOT NULL AND a.password_never_expires
