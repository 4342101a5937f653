SELECT login,
       DATE '2024-02-01' - last_logon::DATE AS days_since_logon,
       DATE '2024-02-01' - password_last_set::DATE AS days_since_password_change
FROM prepare_accounts
