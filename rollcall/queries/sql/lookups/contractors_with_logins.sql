SELECT c.email, c.name, a.login
FROM prepare_contractors c LEFT JOIN prepare_accounts a ON a.email = c.email
