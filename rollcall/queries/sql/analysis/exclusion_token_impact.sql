WITH candidates AS (
    SELECT row_number() OVER () AS id, lower(trim(login, $space)) AS login,
           name IN (SELECT name FROM prepare_baseline) AS is_known
    FROM unclaimed_accounts ANTI JOIN prepare_contractors USING (email)
), hits AS (
    SELECT id, token, is_known, count(*) OVER (PARTITION BY id) AS hiders
    FROM candidates JOIN service_tokens ON contains(login, token)
)
SELECT token, count(id) AS hidden_accounts,
       count(*) FILTER (hiders = 1) AS hidden_alone, count(*) FILTER (is_known) AS known_people
FROM service_tokens LEFT JOIN hits USING (token)
GROUP BY token
