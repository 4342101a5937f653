SELECT login, group_name, min(modified) AS first_seen, max(modified) AS last_seen
FROM update_groups
SEMI JOIN prepare_baseline USING (login)
ANTI JOIN baseline_groups USING (login, group_name)
WHERE NOT is_deleted
GROUP BY login, group_name
