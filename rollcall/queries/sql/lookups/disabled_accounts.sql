SELECT login, name, email FROM prepare_accounts WHERE NOT enabled
