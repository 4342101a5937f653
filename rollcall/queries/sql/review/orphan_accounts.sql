SELECT name, login, display_name, email, title, member_of
FROM unclaimed_accounts
ANTI JOIN prepare_contractors USING (email)
ANTI JOIN service_tokens ON contains(lower(trim(login, $space)), token)
