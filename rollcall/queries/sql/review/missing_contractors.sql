SELECT title, name, email FROM prepare_contractors ANTI JOIN prepare_accounts USING (email)
