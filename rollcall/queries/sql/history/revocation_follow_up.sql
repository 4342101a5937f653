WITH findings AS (
    SELECT 'group_additions' AS report, login, group_name FROM group_additions
    UNION SELECT 'orphan_accounts', login, '(none)' FROM orphan_accounts
    UNION SELECT 'ownerless_admins', admin_login, '(none)' FROM ownerless_admins
    UNION SELECT 'password_never_expires', login, '(none)' FROM password_never_expires
    UNION SELECT 'password_not_required', login, '(none)' FROM password_not_required
    UNION SELECT 'stale_logons', login, '(none)' FROM stale_logons
    UNION SELECT 'stale_passwords', login, '(none)' FROM stale_passwords
), judged AS (
    SELECT f.*, u.modified, u.update_id, (
        is_deleted OR NOT enabled OR CASE report
            WHEN 'group_additions' THEN NOT list_contains(
                [lower(trim(part, $space)) FOR part IN string_split(coalesce(member_of, ''), ',')],
                group_name
            )
            WHEN 'password_never_expires' THEN NOT u.password_never_expires
            WHEN 'password_not_required' THEN NOT u.password_not_required
            WHEN 'stale_logons' THEN last_logon >= DATE '2024-02-01' - 45
            WHEN 'stale_passwords' THEN password_last_set >= DATE '2024-02-01' - 225
        END
    ) IS true AS clears
    FROM findings f
    LEFT JOIN distinct_updates u ON u.login = f.login AND u.modified >= TIMESTAMP '2024-02-01'
    WHERE f.login IS NOT NULL
), outcomes AS (
    SELECT report, login, group_name, min(modified) FILTER (clears) AS fixed_at,
           last(clears ORDER BY modified, update_id) AS stays_clear
    FROM judged
    GROUP BY ALL
)
SELECT report, login, group_name,
       CASE WHEN fixed_at IS NULL THEN 'open' WHEN stays_clear THEN 'fixed' ELSE 'reopened' END
           AS status,
       fixed_at, fixed_at::DATE - DATE '2024-02-01' AS days_to_fix
FROM outcomes
