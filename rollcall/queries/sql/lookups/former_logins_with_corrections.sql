SELECT name, login FROM prepare_baseline ANTI JOIN reviewed_values ON full_name = name
UNION ALL
SELECT full_name, login FROM reviewed_values
