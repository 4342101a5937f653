SELECT name, email FROM prepare_hr ANTI JOIN recover_emails USING (name)
UNION ALL
SELECT name, email FROM recover_emails
