WITH admin_groups AS (
    SELECT DISTINCT replace(login, 'a-', '') AS owner, lower(trim(piece, $space)) AS group_name
    FROM (SELECT login, unnest(string_split(member_of, ',')) AS piece FROM admin_accounts)
    WHERE group_name <> ''
)
SELECT h.name AS full_name, m.email, m.login, m.title,
       (SELECT min(role) FROM prepare_baseline b WHERE b.name = h.name) AS job_role,
       h.department, h.office, m.member_of,
       (SELECT string_agg(group_name, ',' ORDER BY group_name)
        FROM admin_groups WHERE owner = m.login) AS admin_member_of
FROM prepare_hr h JOIN upsert_master m ON h.name = m.name
