WITH RECURSIVE links AS (
    SELECT DISTINCT source, target FROM nesting_links
), walks AS (
    SELECT DISTINCT group_name AS start, group_name AS reached, [group_name] AS way
    FROM login_groups
    UNION ALL
    SELECT start, target, list_append(way, target)
    FROM walks JOIN links ON source = reached
    WHERE NOT list_contains(way, target)
), ways AS (
    SELECT login, reached, way, count(*) OVER (PARTITION BY login, reached) AS all_ways,
           count(DISTINCT reached) OVER (PARTITION BY login) AS held
    FROM (SELECT DISTINCT * FROM login_groups) JOIN walks ON start = group_name
    ANTI JOIN admin_accounts USING (login)
    WHERE reached IN (SELECT group_name FROM baseline_admin_groups)
), needed AS (
    SELECT login, held, way[step] AS source, way[step + 1] AS target
    FROM (SELECT *, unnest(range(1, len(way))) AS step FROM ways)
    GROUP BY login, held, reached, all_ways, source, target
    HAVING count(*) = all_ways
), ended AS (
    SELECT source, target, login, held, count(*) AS lost FROM needed GROUP BY ALL
)
SELECT source AS group_name, target AS parent_group,
       coalesce(sum(lost), 0)::BIGINT AS access_ended, count(login) AS logins_affected,
       count(*) FILTER (lost = held) AS logins_cleared
FROM links LEFT JOIN ended USING (source, target)
GROUP BY source, target
