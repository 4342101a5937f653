WITH breaches AS (
    SELECT login, name, email, last_logon,
           EXISTS (SELECT 1 FROM access_master m WHERE m.login = a.login) AS in_master,
           unnest([
               CASE WHEN last_logon IS NULL THEN 'never_logged_on' END,
               CASE WHEN last_logon < TIMESTAMP '2023-12-18' THEN 'stale_logon' END,
               CASE WHEN password_last_set < TIMESTAMP '2023-06-21' THEN 'stale_password' END,
               CASE WHEN password_never_expires THEN 'password_never_expires' END,
               CASE WHEN password_not_required THEN 'password_not_required' END
           ]) AS rule
    FROM prepare_accounts a
    WHERE enabled
)
SELECT login, name, email, rule, if(in_master, 'no_logon', 'not_in_master') AS reason
FROM breaches
WHERE rule IS NOT NULL
  AND (NOT in_master OR (last_logon IS NULL AND rule <> 'password_not_required'))
