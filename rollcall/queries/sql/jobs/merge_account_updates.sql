WITH latest AS (
    SELECT * FROM distinct_updates
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY modified DESC, update_id DESC) = 1
), applying AS (
    SELECT * FROM latest u
    ANTI JOIN prepare_accounts a ON a.login = u.login AND a.modified > u.modified
)
SELECT login, email, title, member_of, enabled, password_never_expires, password_not_required,
       last_logon, password_last_set, last_bad_password, modified, origin
FROM (
    SELECT *, 'export' AS origin FROM prepare_accounts ANTI JOIN applying USING (login)
    UNION ALL BY NAME
    SELECT *, 'feed' AS origin FROM applying WHERE NOT is_deleted
)
