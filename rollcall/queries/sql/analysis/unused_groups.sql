SELECT lower(trim(piece, $space)) AS group_name, count(DISTINCT login) AS members,
       max(logon) AS last_logon
FROM (
    SELECT login, enabled, last_logon AS logon, unnest(string_split(member_of, ',')) AS piece
    FROM prepare_accounts
)
WHERE group_name <> '' AND login IS NOT NULL
GROUP BY group_name
HAVING count(*) FILTER (enabled IS NOT false AND logon >= TIMESTAMP '2023-12-18') = 0
