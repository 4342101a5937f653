SELECT DISTINCT login, lower(trim(piece, $space)) AS group_name
FROM (SELECT login, unnest(string_split(member_of, ',')) AS piece FROM prepare_accounts)
WHERE group_name <> '' AND login IS NOT NULL
