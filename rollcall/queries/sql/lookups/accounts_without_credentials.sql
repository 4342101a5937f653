SELECT login, name, display_name, email, title, member_of FROM prepare_accounts
