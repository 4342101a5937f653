WITH keyed AS (
    SELECT 'hr' AS source, name, email, NULL::VARCHAR AS login,
           dense_rank() OVER (ORDER BY h) AS content
    FROM prepare_hr h
    UNION ALL
    SELECT 'accounts', name, email, lower(trim(login, $space)), dense_rank() OVER (ORDER BY a)
    FROM prepare_accounts a
    UNION ALL
    SELECT 'baseline', name, email, lower(trim(login, $space)), dense_rank() OVER (ORDER BY b)
    FROM prepare_baseline b
)
SELECT source, key_kind, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed UNPIVOT (key_value FOR key_kind IN (name, email, login))
GROUP BY ALL
HAVING row_count > 1
