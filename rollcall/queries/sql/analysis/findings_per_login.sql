WITH entries AS (
    SELECT login, 'group_additions' AS report FROM group_additions
    UNION SELECT login, 'new_hires' FROM new_hires
    UNION SELECT login, 'orphan_accounts' FROM orphan_accounts
    UNION SELECT admin_login, 'ownerless_admins' FROM ownerless_admins
    UNION SELECT login, 'password_never_expires' FROM password_never_expires
    UNION SELECT login, 'password_not_required' FROM password_not_required
    UNION SELECT login, 'stale_logons' FROM stale_logons
    UNION SELECT login, 'stale_passwords' FROM stale_passwords
    UNION SELECT login, 'title_changes' FROM title_changes
)
SELECT login, string_agg(report, ',' ORDER BY report) AS findings, count(*) AS finding_count,
       (SELECT count(DISTINCT group_name) FROM group_additions g WHERE g.login = e.login)
           AS added_groups,
       dense_rank() OVER (ORDER BY count(*) DESC) AS priority
FROM entries e
WHERE login IS NOT NULL
GROUP BY login
