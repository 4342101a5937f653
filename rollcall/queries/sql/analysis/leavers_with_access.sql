WITH leavers AS (
    SELECT * FROM prepare_baseline ANTI JOIN prepare_hr USING (name) WHERE name IS NOT NULL
), open_accounts AS (
    SELECT * FROM prepare_accounts
    ANTI JOIN corrected_roster USING (email)
    ANTI JOIN prepare_contractors USING (email)
    WHERE enabled AND login IS NOT NULL
)
SELECT l.name, a.login, max(a.last_logon) AS last_logon,
       DATE '2024-02-01' - max(a.last_logon)::DATE AS days_since_logon
FROM leavers l JOIN open_accounts a ON a.email = l.email OR a.login = l.login
GROUP BY l.name, a.login
