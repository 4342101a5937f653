WITH latest AS (
    SELECT * FROM distinct_updates
    WHERE modified <= TIMESTAMP '2024-03-15 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY modified DESC, update_id DESC) = 1
), applying AS (
    SELECT * FROM latest u
    ANTI JOIN prepare_accounts a ON a.login = u.login AND a.modified > u.modified
), directory AS (
    SELECT *, 'export' AS origin FROM prepare_accounts ANTI JOIN applying USING (login)
    UNION ALL BY NAME
    SELECT *, 'feed' AS origin FROM applying WHERE NOT is_deleted
)
SELECT login, lower(trim(piece, $space)) AS group_name, bool_or(enabled) AS enabled, origin,
       max(modified) AS modified
FROM (SELECT *, unnest(string_split(member_of, ',')) AS piece FROM directory)
WHERE login IS NOT NULL AND group_name <> ''
GROUP BY login, group_name, origin
