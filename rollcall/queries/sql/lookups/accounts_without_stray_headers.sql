SELECT login, name, email FROM prepare_accounts WHERE login IS DISTINCT FROM 'SamAccountName'
