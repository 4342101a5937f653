SELECT login, name, email, enabled,
       CASE WHEN EXISTS (SELECT 1 FROM admin_accounts x
                         WHERE x.login = a.login AND x.name IS NOT DISTINCT FROM a.name)
                THEN 'admin'
            WHEN email IN (SELECT email FROM corrected_roster) THEN 'employee'
            WHEN email IN (SELECT email FROM prepare_contractors) THEN 'contractor'
            WHEN EXISTS (SELECT 1 FROM service_tokens
                         WHERE contains(lower(trim(a.login, $space)), token)) THEN 'service'
            WHEN email IS NULL THEN 'no_email'
            ELSE 'orphan' END AS category,
       coalesce(email IN (SELECT email FROM prepare_baseline)
                OR login IN (SELECT login FROM prepare_baseline), false) AS in_baseline
FROM prepare_accounts a
