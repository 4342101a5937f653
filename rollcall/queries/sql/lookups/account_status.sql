SELECT login,
       CASE enabled WHEN true THEN 'enabled' WHEN false THEN 'disabled' ELSE 'unknown' END AS status
FROM prepare_accounts
