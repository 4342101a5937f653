SELECT r.name, r.email, a.login, a.title, a.member_of
FROM corrected_roster r LEFT JOIN prepare_accounts a ON r.email = a.email
