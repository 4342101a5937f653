SELECT * REPLACE (lower(trim(email, $space)) AS email)
FROM (
    SELECT DISTINCT * EXCLUDE (email, title, member_of),
           CASE WHEN trim(COLUMNS(['email', 'title', 'member_of']), $space)
                     NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan')
                THEN COLUMNS(['email', 'title', 'member_of']) END
    FROM account_updates
)
