WITH former AS (
    SELECT name, min(lower(trim(department, $space))) AS department
    FROM prepare_baseline WHERE name IS NOT NULL GROUP BY name
), typical AS (
    SELECT f.department, group_name
    FROM former f JOIN baseline_groups USING (name)
    GROUP BY f.department, group_name
    HAVING 2 * count(DISTINCT name)
        >= (SELECT count(*) FROM former x WHERE x.department = f.department)
)
SELECT DISTINCT f.name, g.group_name, f.department AS former_department, p.department
FROM former f
JOIN roster_people p ON p.name = f.name AND p.department <> f.department
JOIN master_groups g ON g.name = f.name
SEMI JOIN baseline_groups b ON b.name = f.name AND b.group_name = g.group_name
SEMI JOIN typical old_job ON old_job.department = f.department AND old_job.group_name = g.group_name
ANTI JOIN typical new_job ON new_job.department = p.department AND new_job.group_name = g.group_name
