SELECT email, h.name, a.login FROM prepare_hr h FULL JOIN prepare_accounts a USING (email)
