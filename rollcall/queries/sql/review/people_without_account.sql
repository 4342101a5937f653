SELECT name, email FROM corrected_roster ANTI JOIN prepare_accounts USING (email)
