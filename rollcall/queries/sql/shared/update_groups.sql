SELECT DISTINCT update_id, login, modified, is_deleted, lower(trim(piece, $space)) AS group_name
FROM (SELECT *, unnest(string_split(member_of, ',')) AS piece FROM distinct_updates)
WHERE group_name <> ''
