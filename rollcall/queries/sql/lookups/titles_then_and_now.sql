SELECT login, b.title AS former_title, a.title
FROM prepare_baseline b JOIN prepare_accounts a USING (login)
