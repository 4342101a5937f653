SELECT login, group_name FROM baseline_groups INTERSECT SELECT login, group_name FROM login_groups
