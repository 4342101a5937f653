SELECT name, email, login, title, member_of,
       count(*) FILTER (NOT is_after) AS copies_before, count(*) FILTER (is_after) AS copies_after
FROM (
    SELECT *, false AS is_after FROM access_master
    UNION ALL
    SELECT *, true FROM upsert_master
)
GROUP BY ALL
HAVING copies_before <> copies_after
