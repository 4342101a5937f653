SELECT login, last_logon,
       try_strptime(trim(last_logon, $space), ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %I:%M:%S %p'])
           AS logon_at
FROM directory_accounts
