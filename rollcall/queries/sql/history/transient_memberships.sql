WITH steps AS (
    SELECT login, update_id, modified,
           row_number() OVER (PARTITION BY login ORDER BY modified, update_id) AS step
    FROM distinct_updates
), held AS (
    SELECT s.login, group_name, step,
           step - row_number() OVER (PARTITION BY s.login, group_name ORDER BY step) AS run
    FROM steps s JOIN update_groups USING (update_id)
    WHERE NOT is_deleted
), runs AS (
    SELECT login, group_name, min(step) AS first_step, max(step) AS last_step
    FROM held GROUP BY login, group_name, run
)
SELECT granted.update_id AS grant_update_id, group_name, r.login,
       granted.modified AS granted_at, revoked.modified AS revoked_at,
       date_sub('second', granted.modified, revoked.modified) AS held_seconds
FROM runs r
JOIN steps granted ON granted.login = r.login AND granted.step = first_step
JOIN steps revoked ON revoked.login = r.login AND revoked.step = last_step + 1
WHERE first_step > 1
