SELECT email,
       count(*) FILTER (source = 'hr') AS hr_rows,
       count(*) FILTER (source = 'accounts') AS account_rows,
       count(*) FILTER (source = 'baseline') AS baseline_rows,
       count(*) FILTER (source = 'contractors') AS contractor_rows,
       CASE WHEN hr_rows + contractor_rows > 0 AND account_rows > 0 THEN 'linked'
            WHEN hr_rows + contractor_rows > 0 THEN 'person_only'
            WHEN account_rows > 0 THEN 'account_only'
            ELSE 'baseline_only' END AS status
FROM (
    SELECT email, 'hr' AS source FROM prepare_hr
    UNION ALL SELECT email, 'accounts' FROM prepare_accounts
    UNION ALL SELECT email, 'baseline' FROM prepare_baseline
    UNION ALL SELECT email, 'contractors' FROM prepare_contractors
)
WHERE email IS NOT NULL
GROUP BY email
