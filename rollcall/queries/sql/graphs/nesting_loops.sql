WITH RECURSIVE reaches AS (
    SELECT source, target FROM nesting_links
    UNION
    SELECT r.source, l.target FROM reaches r JOIN nesting_links l ON l.source = r.target
)
SELECT there.source AS group_name, min(there.target) AS loop_id, count(*) AS loop_size
FROM reaches there JOIN reaches back ON back.source = there.target AND back.target = there.source
GROUP BY there.source
HAVING loop_size > 1
