SELECT login, replace(login, 'a-', '') AS base_login FROM admin_accounts
