SELECT login, update_id, email, title, member_of, enabled, password_never_expires,
       password_not_required, last_logon, password_last_set, last_bad_password, modified
FROM distinct_updates
QUALIFY row_number() OVER (PARTITION BY login ORDER BY modified DESC, update_id DESC) = 1
    AND NOT is_deleted
