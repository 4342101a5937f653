WITH members AS (
    SELECT name, supervisor, count(*) OVER (PARTITION BY supervisor) AS team_size
    FROM roster_people SEMI JOIN access_master USING (name)
    WHERE supervisor IS NOT NULL
), held AS (
    SELECT *, count(*) OVER (PARTITION BY group_name) AS company_holders
    FROM (SELECT DISTINCT name, group_name FROM master_groups)
)
SELECT name, group_name, supervisor, team_size, company_holders
FROM members JOIN held USING (name)
WHERE team_size >= 5
QUALIFY count(*) OVER (PARTITION BY supervisor, group_name) = 1
