SELECT * FROM prepare_accounts ANTI JOIN corrected_roster USING (email) WHERE email IS NOT NULL
