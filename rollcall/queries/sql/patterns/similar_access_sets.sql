WITH sets AS (
    SELECT min(login) AS login, held
    FROM (SELECT login, list(group_name ORDER BY group_name) AS held
          FROM login_groups GROUP BY login)
    WHERE len(held) >= 5
    GROUP BY held
), members AS (
    SELECT login, len(held) AS size, unnest(held) AS group_name FROM sets
)
SELECT a.login AS login_a, b.login AS login_b, count(*) AS shared_groups,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM members a JOIN members b ON a.group_name = b.group_name AND a.login < b.login
GROUP BY a.login, b.login, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
