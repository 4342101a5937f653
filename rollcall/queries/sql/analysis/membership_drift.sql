WITH present AS (
    SELECT name, 'standard' AS scope, group_name FROM master_groups
    UNION
    SELECT name, 'admin', lower(trim(piece, $space)) AS group_name
    FROM (SELECT name, unnest(string_split(admin_member_of, ',')) AS piece FROM admin_owners)
    WHERE group_name <> ''
), former AS (
    SELECT name, 'standard' AS scope, group_name FROM baseline_groups
    UNION
    SELECT name, 'admin', group_name FROM baseline_admin_groups
)
SELECT *
FROM (
    SELECT *, 'added' AS change FROM (SELECT * FROM present EXCEPT SELECT * FROM former)
    UNION ALL
    SELECT *, 'removed' FROM (SELECT * FROM former EXCEPT SELECT * FROM present)
)
SEMI JOIN access_master USING (name)
SEMI JOIN prepare_baseline USING (name)
