SELECT login, email,
       CASE WHEN trim(email, $space) NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan')
            THEN lower(trim(email, $space)) END AS email_key
FROM directory_accounts
