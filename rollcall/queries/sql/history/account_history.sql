WITH states AS (
    SELECT login, modified, update_id, is_deleted, enabled, email,
           lower(trim(title, $space)) AS title,
           (SELECT string_agg(group_name, ',' ORDER BY group_name)
            FROM update_groups g WHERE g.update_id = u.update_id) AS group_set
    FROM distinct_updates u
), starts AS (
    SELECT * FROM states
    QUALIFY (is_deleted, enabled, email, title, group_set) IS DISTINCT FROM
            lag((is_deleted, enabled, email, title, group_set))
                OVER (PARTITION BY login ORDER BY modified, update_id)
)
SELECT login, row_number() OVER timeline AS version, modified AS valid_from,
       lead(modified) OVER timeline AS valid_to, is_deleted, enabled, email, title, group_set
FROM starts
WINDOW timeline AS (PARTITION BY login ORDER BY modified, update_id)
