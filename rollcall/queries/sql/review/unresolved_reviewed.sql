SELECT full_name AS name, login FROM reviewed_values ANTI JOIN prepare_accounts USING (login)
