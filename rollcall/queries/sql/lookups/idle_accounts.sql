SELECT login, name, email, last_logon
FROM prepare_accounts WHERE last_logon < TIMESTAMP '2023-12-18'
