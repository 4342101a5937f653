SELECT login, group_name FROM baseline_groups WHERE login IS NOT NULL
EXCEPT
SELECT login, group_name FROM login_groups
