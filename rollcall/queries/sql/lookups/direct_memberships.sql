SELECT login, group_name FROM login_groups
