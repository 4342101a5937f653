SELECT * FROM link_accounts ANTI JOIN unmatched_people USING (name)
