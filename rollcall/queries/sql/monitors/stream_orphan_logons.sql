SELECT login, count(DISTINCT last_logon) AS logons,
       min(last_logon) AS first_logon, max(last_logon) AS latest_logon
FROM distinct_updates
ANTI JOIN corrected_roster USING (email)
ANTI JOIN prepare_contractors USING (email)
ANTI JOIN service_tokens ON contains(lower(trim(login, $space)), token)
WHERE NOT is_deleted AND last_logon >= TIMESTAMP '2024-02-01' AND email IS NOT NULL
GROUP BY login
