SELECT DISTINCT name, lower(trim(piece, $space)) AS group_name
FROM (SELECT name, unnest(string_split(admin_member_of, ',')) AS piece FROM prepare_baseline)
WHERE group_name <> ''
