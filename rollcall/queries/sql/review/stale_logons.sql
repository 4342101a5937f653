SELECT m.name, m.login, m.email, m.title, a.last_logon,
       DATE '2024-02-01' - a.last_logon::DATE AS days_since_logon
FROM prepare_accounts a JOIN access_master m ON a.login = m.login
WHERE a.last_logon < TIMESTAMP '2023-12-18'
