WITH logons AS (
    SELECT login, last_logon AS logon_at, bool_or(on_feed) AS on_feed,
           lag(last_logon) OVER (PARTITION BY login ORDER BY last_logon) AS previous_logon
    FROM (
        SELECT login, last_logon, true AS on_feed FROM distinct_updates
        UNION ALL
        SELECT login, last_logon, false FROM prepare_accounts
    )
    WHERE last_logon IS NOT NULL
    GROUP BY login, last_logon
)
SELECT login, logon_at, previous_logon, logon_at::DATE - previous_logon::DATE AS idle_days
FROM logons
WHERE on_feed AND logon_at >= TIMESTAMP '2024-02-01' AND idle_days > 45
