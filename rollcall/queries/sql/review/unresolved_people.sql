SELECT name, email FROM unmatched_people ANTI JOIN recover_emails USING (name)
