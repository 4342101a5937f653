WITH RECURSIVE below_a_root AS (
    SELECT name, if(supervisor IS NULL, 'top', 'missing') AS outcome, name AS top_name,
           0::BIGINT AS depth
    FROM roster_people p ANTI JOIN roster_people boss ON boss.name = p.supervisor
    UNION ALL
    SELECT p.name, outcome, top_name, depth + 1
    FROM below_a_root b JOIN roster_people p ON p.supervisor = b.name
)
SELECT name, supervisor, coalesce(outcome, 'loop') AS outcome, top_name, depth
FROM roster_people LEFT JOIN below_a_root USING (name)
