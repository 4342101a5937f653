WITH RECURSIVE walks AS (
    SELECT DISTINCT group_name AS start, group_name AS reached, [group_name] AS route
    FROM login_groups
    UNION ALL
    SELECT start, target, list_append(route, target)
    FROM walks JOIN nesting_links ON source = reached
    WHERE NOT list_contains(route, target)
)
SELECT login, reached AS group_name, min(len(route)) - 1 AS hops
FROM login_groups JOIN walks ON start = group_name
GROUP BY login, reached
