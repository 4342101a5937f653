SELECT name, login, display_name, email, title, member_of
FROM prepare_accounts SEMI JOIN prepare_contractors USING (email)
