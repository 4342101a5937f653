WITH present AS (
    SELECT name,
           list_distinct(list(lower(trim(COLUMNS(['title', 'department', 'office']), $space))))
    FROM prepare_hr WHERE name IS NOT NULL GROUP BY name
), former AS (
    SELECT name,
           list_distinct(list(lower(trim(COLUMNS(['title', 'department', 'office']), $space))))
    FROM prepare_baseline WHERE name IS NOT NULL GROUP BY name
), compared AS (
    SELECT coalesce(p.name, f.name) AS name, f.name IS NULL AS joined, p.name IS NULL AS has_left,
           coalesce(p.title <> [] AND f.title <> [] AND NOT p.title && f.title, false)
               AS title_changed,
           coalesce(p.department <> [] AND f.department <> []
                    AND NOT p.department && f.department, false) AS department_changed,
           coalesce(p.office <> [] AND f.office <> [] AND NOT p.office && f.office, false)
               AS office_changed,
           list_min(f.title) AS former_title, list_min(p.title) AS new_title
    FROM present p FULL JOIN former f ON p.name = f.name
)
SELECT name,
       CASE WHEN joined THEN 'joiner' WHEN has_left THEN 'leaver' ELSE 'mover' END AS movement,
       title_changed, department_changed, office_changed, former_title, new_title
FROM compared
WHERE joined OR has_left OR title_changed OR department_changed OR office_changed
