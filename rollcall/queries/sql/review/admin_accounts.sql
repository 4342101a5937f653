SELECT enabled, name, login, display_name, email, title, member_of
FROM prepare_accounts
ANTI JOIN exclusion_tokens ON applies_to = 'admin_name' AND token <> '' AND contains(name, token)
WHERE contains(login, 'a-')
