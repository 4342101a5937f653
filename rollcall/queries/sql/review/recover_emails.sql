SELECT min(name) AS name, email
FROM (
    SELECT u.name, b.email FROM unmatched_people u JOIN prepare_baseline b ON u.name = b.name
    UNION ALL
    SELECT u.name, u.email FROM unmatched_people u JOIN prepare_baseline b ON u.email = b.email
    WHERE u.name IS NOT NULL AND b.name IS NOT NULL
)
WHERE contains(email, '@example.com')
GROUP BY email
