SELECT login,
       nullif(lower(trim(concat_ws(' ', given_name, surname), $space)), '') AS name,
       display_name, lower(trim(email, $space)) AS email, title, member_of,
       CASE lower(trim(COLUMNS('enabled|password_n'), $space))
           WHEN 'true' THEN true WHEN 'false' THEN false END,
       try_strptime(trim(COLUMNS('last_|modified'), $space),
                    ['%Y-%m-%d %H:%M:%S', '%m/%d/%Y %I:%M:%S %p'])
FROM directory_values
