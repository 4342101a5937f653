WITH dates AS (
    SELECT DATE '2024-02-01' + 7 * week::INTEGER AS review_date FROM range(14) weeks(week)
), latest AS (
    SELECT * FROM dates JOIN distinct_updates ON modified < review_date
    QUALIFY row_number() OVER (PARTITION BY review_date, login
                               ORDER BY modified DESC, update_id DESC) = 1
), applying AS (
    SELECT * FROM latest u
    ANTI JOIN prepare_accounts a ON a.login = u.login AND a.modified > u.modified
), directory AS (
    SELECT * FROM (SELECT * FROM dates JOIN prepare_accounts ON enabled)
    ANTI JOIN applying USING (review_date, login)
    UNION ALL BY NAME
    SELECT * FROM applying WHERE enabled AND NOT is_deleted
)
SELECT review_date, count(enabled) AS enabled_accounts,
       count(enabled) FILTER (last_logon IS NULL) AS never_logged_on,
       count(*) FILTER (last_logon < review_date - 45) AS stale_logon_count,
       count(*) FILTER (password_last_set < review_date - 225) AS stale_password_count,
       count(*) FILTER (password_never_expires) AS never_expires_count,
       count(*) FILTER (password_not_required) AS not_required_count
FROM dates LEFT JOIN directory USING (review_date)
GROUP BY review_date
