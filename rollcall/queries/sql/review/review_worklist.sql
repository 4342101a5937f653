SELECT u.name, u.email AS hr_email, m.email AS recovered_email, m.login, m.title, m.member_of
FROM unmatched_people u LEFT JOIN access_master m ON u.name = m.name AND m.login <> 'SamAccountName'
