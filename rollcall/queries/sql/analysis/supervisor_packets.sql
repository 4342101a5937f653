WITH lines AS (
    SELECT DISTINCT name, login, lower(trim(piece, $space)) AS group_name
    FROM (SELECT name, login, unnest(string_split(member_of, ',')) AS piece FROM upsert_master)
    WHERE group_name <> ''
)
SELECT coalesce(supervisor, '(none)') AS supervisor,
       count(DISTINCT name) AS people, count(DISTINCT login) AS logins, count(*) AS line_count,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM baseline_groups b
                                    WHERE b.name = l.name AND b.group_name = l.group_name))
           AS new_lines
FROM lines l JOIN roster_people USING (name)
GROUP BY 1
