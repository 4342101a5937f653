SELECT modified::DATE AS day,
       count(*) FILTER (timely) AS updates,
       count(DISTINCT login) FILTER (timely) AS logins,
       count(*) FILTER (timely AND last_logon = modified) AS logons,
       count(*) FILTER (timely AND password_last_set = modified) AS password_changes,
       count(*) FILTER (timely AND last_bad_password = modified) AS bad_passwords,
       count(*) FILTER (timely AND is_deleted) AS deletions,
       count(*) FILTER (NOT timely) AS late_updates
FROM (SELECT *, collected_at <= modified + INTERVAL 48 HOURS AS timely FROM distinct_updates)
GROUP BY day
