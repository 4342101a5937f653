SELECT login, last_bad_password, last_logon, password_last_set,
       password_never_expires, password_not_required, modified
FROM prepare_accounts SEMI JOIN access_master USING (login)
WHERE password_not_required
