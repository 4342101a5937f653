SELECT name, email,
       coalesce(email IN (SELECT email FROM prepare_accounts), false) AS has_account,
       coalesce(email IN (SELECT email FROM prepare_contractors), false) AS is_contractor
FROM prepare_hr
