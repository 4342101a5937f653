SELECT m.name, a.name AS admin_name, m.login, a.login AS admin_login, m.email,
       a.email AS admin_email, m.title, m.member_of, a.member_of AS admin_member_of
FROM admin_accounts a JOIN access_master m ON m.login = replace(a.login, 'a-', '')
