WITH failures AS (
    SELECT DISTINCT login, last_bad_password AS failed_at
    FROM distinct_updates WHERE last_bad_password IS NOT NULL
), gaps AS (
    SELECT *, failed_at - lag(failed_at) OVER (PARTITION BY login ORDER BY failed_at) AS gap
    FROM failures
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 10 MINUTES)
                  OVER (PARTITION BY login ORDER BY failed_at) AS burst
    FROM gaps
)
SELECT login, min(failed_at) AS first_attempt, max(failed_at) AS last_attempt, count(*) AS attempts
FROM numbered
GROUP BY login, burst
HAVING attempts >= 5
