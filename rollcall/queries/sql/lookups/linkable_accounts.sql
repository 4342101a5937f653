SELECT login, name, email FROM prepare_accounts WHERE login IS NOT NULL AND email IS NOT NULL
