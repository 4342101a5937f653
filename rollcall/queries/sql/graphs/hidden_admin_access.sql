WITH RECURSIVE walks AS (
    SELECT DISTINCT group_name AS start, group_name AS reached, [group_name] AS way
    FROM login_groups
    UNION ALL
    SELECT start, target, list_append(way, target)
    FROM walks JOIN nesting_links ON source = reached
    WHERE NOT list_contains(way, target)
)
SELECT login, reached AS admin_group, len(way) - 1 AS hops, array_to_string(way, ',') AS route
FROM login_groups JOIN walks ON start = group_name
ANTI JOIN admin_accounts USING (login)
WHERE reached IN (SELECT group_name FROM baseline_admin_groups)
QUALIFY row_number() OVER (PARTITION BY login, reached ORDER BY len(way), way) = 1
