SELECT 'review_worklist' AS report, count(*) AS row_count FROM review_worklist
UNION ALL SELECT 'missing_contractors', count(*) FROM missing_contractors
UNION ALL SELECT 'new_hires', count(*) FROM new_hires
UNION ALL SELECT 'title_changes', count(*) FROM title_changes
UNION ALL SELECT 'group_additions', count(*) FROM group_additions
UNION ALL SELECT 'active_contractors', count(*) FROM active_contractors
UNION ALL SELECT 'orphan_accounts', count(*) FROM orphan_accounts
UNION ALL SELECT 'admin_owners', count(*) FROM admin_owners
UNION ALL SELECT 'ownerless_admins', count(*) FROM ownerless_admins
UNION ALL SELECT 'access_master', count(*) FROM access_master
