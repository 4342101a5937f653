WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY group_name) AS size FROM login_groups QUALIFY size >= 5
)
SELECT a.group_name AS group_a, b.group_name AS group_b, a.size AS members_a, b.size AS members_b,
       count(*) AS shared_members, count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.login = b.login AND a.group_name < b.group_name
GROUP BY a.group_name, b.group_name, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
