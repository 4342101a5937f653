WITH pairs(group_a, group_b) AS (
    VALUES ('payments request', 'payments approve'),
           ('payee edit', 'payments approve'),
           ('code commit', 'release deploy')
), conflicts AS (
    SELECT a.name, group_a, group_b, bool_or(a.login = b.login) AS same_login
    FROM pairs
    JOIN master_groups a ON a.group_name = group_a
    JOIN master_groups b ON b.group_name = group_b AND b.name = a.name
    GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT group_name) FROM baseline_groups f
           WHERE f.name = c.name AND group_name IN (c.group_a, c.group_b)) < 2 AS is_new
FROM conflicts c
