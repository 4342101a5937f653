WITH total AS (
    SELECT count(DISTINCT login) AS logins, greatest(5, logins / 100) AS needed FROM login_groups
), singles AS (
    SELECT * FROM login_groups
    QUALIFY count(*) OVER (PARTITION BY group_name) >= (SELECT needed FROM total)
), pairs AS (
    SELECT login, a.group_name || ',' || b.group_name AS bundle, b.group_name
    FROM singles a JOIN singles b USING (login) WHERE a.group_name < b.group_name
    QUALIFY count(*) OVER (PARTITION BY a.group_name, b.group_name) >= (SELECT needed FROM total)
), triples AS (
    SELECT login, a.bundle || ',' || b.group_name AS bundle, b.group_name
    FROM pairs a JOIN singles b USING (login) WHERE a.group_name < b.group_name
    QUALIFY count(*) OVER (PARTITION BY a.bundle, b.group_name) >= (SELECT needed FROM total)
), quadruples AS (
    SELECT login, a.bundle || ',' || b.group_name AS bundle, b.group_name
    FROM triples a JOIN singles b USING (login) WHERE a.group_name < b.group_name
    QUALIFY count(*) OVER (PARTITION BY a.bundle, b.group_name) >= (SELECT needed FROM total)
)
SELECT bundle, len(string_split(bundle, ',')) AS bundle_size, count(*) AS holders,
       count(*) / (SELECT logins FROM total) AS support
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples UNION ALL SELECT * FROM quadruples)
GROUP BY bundle
