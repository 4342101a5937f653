SELECT r.full_name AS name, a.email, a.login, a.title, a.member_of
FROM reviewed_values r JOIN prepare_accounts a ON r.login = a.login
