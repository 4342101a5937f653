SELECT * FROM link_accounts WHERE login IS NOT NULL
