WITH placed AS (
    SELECT name, coalesce(department, '(none)') AS unit, coalesce(office, '(none)') AS site
    FROM roster_people
)
SELECT CASE grouping(unit, site) WHEN 0 THEN 'office' WHEN 1 THEN 'department' ELSE 'total' END
           AS level,
       coalesce(unit, '(all)') AS department, coalesce(site, '(all)') AS office,
       count(*) AS people,
       count(*) FILTER (name IN (SELECT name FROM access_master)) AS with_account,
       count(*) FILTER (name IN (SELECT name FROM review_worklist)) AS on_worklist,
       count(*) FILTER (name IN (SELECT name FROM new_hires)) AS newly_hired,
       count(*) FILTER (name IN (SELECT name FROM group_additions)) AS with_added_groups,
       count(*) FILTER (name IN (SELECT name FROM admin_owners)) AS with_admin,
       count(*) FILTER (name IN (SELECT name FROM stale_logons
                                 UNION SELECT name FROM stale_passwords
                                 UNION SELECT name FROM password_never_expires))
           AS with_credential_finding,
       with_credential_finding / nullif(with_account, 0) AS finding_rate
FROM placed
GROUP BY ROLLUP (unit, site)
