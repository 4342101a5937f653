WITH RECURSIVE reaches AS (
    SELECT name AS member, supervisor, supervisor AS manager FROM roster_people
    UNION
    SELECT member, r.supervisor, p.supervisor
    FROM reaches r JOIN roster_people p ON p.name = manager
)
SELECT manager AS name, count(*) FILTER (supervisor = manager) AS direct_reports,
       count(*) AS all_reports,
       count(*) FILTER (member IN (SELECT name FROM review_worklist)) AS on_worklist,
       count(*) FILTER (member IN (SELECT name FROM stale_logons)) AS with_stale_logon
FROM reaches
WHERE member <> manager AND manager IN (SELECT name FROM roster_people)
GROUP BY manager
