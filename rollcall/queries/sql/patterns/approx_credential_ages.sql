WITH ages AS (
    SELECT coalesce(lower(trim(title, $space)), '(none)') AS title,
           DATE '2024-02-01' - last_logon::DATE AS logon,
           DATE '2024-02-01' - password_last_set::DATE AS password
    FROM prepare_accounts
    WHERE enabled
)
SELECT title, measure, count(*) AS accounts, quantile_disc(age, 0.5) AS p50,
       quantile_disc(age, 0.9) AS p90, quantile_disc(age, 0.99) AS p99
FROM ages UNPIVOT (age FOR measure IN (logon, password))
GROUP BY title, measure
