SELECT login,
       CASE COLUMNS('enabled|password_n') WHEN true THEN 'True' WHEN false THEN 'False' END,
       strftime(COLUMNS('last_|modified'), '%Y-%m-%d %H:%M:%S')
FROM prepare_accounts
