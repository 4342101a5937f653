SELECT DISTINCT name, login, lower(trim(piece, $space)) AS group_name
FROM (SELECT name, login, unnest(string_split(member_of, ',')) AS piece FROM prepare_baseline)
WHERE group_name <> ''
