SELECT login, name, email FROM prepare_accounts WHERE contains(login, 'a-')
