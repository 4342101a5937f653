SELECT name, email FROM prepare_hr ANTI JOIN prepare_accounts USING (email)
