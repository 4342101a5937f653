SELECT name, login, email, title, group_name
FROM membership_edges
SEMI JOIN prepare_baseline USING (name)
ANTI JOIN baseline_groups USING (name, group_name)
