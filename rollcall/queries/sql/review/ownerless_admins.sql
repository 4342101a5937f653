SELECT a.login AS admin_login, a.name, a.member_of AS admin_member_of
FROM admin_accounts a ANTI JOIN access_master m ON m.login = replace(a.login, 'a-', '')
