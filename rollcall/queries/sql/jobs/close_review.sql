SELECT 'upsert_master' AS report, count(*) AS row_count FROM upsert_master
UNION ALL SELECT 'role_sheet', count(*) FROM role_sheet
UNION ALL SELECT 'password_not_required', count(*) FROM password_not_required
UNION ALL SELECT 'stale_logons', count(*) FROM stale_logons
UNION ALL SELECT 'stale_passwords', count(*) FROM stale_passwords
UNION ALL SELECT 'password_never_expires', count(*) FROM password_never_expires
