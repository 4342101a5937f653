SELECT CASE WHEN trim(COLUMNS(*), $space) NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan')
            THEN COLUMNS(*) END
FROM (
    SELECT login, given_name, surname, display_name, email, title, member_of,
           enabled, password_never_expires, password_not_required,
           last_logon, password_last_set, last_bad_password, modified
    FROM directory_accounts
)
