SELECT logon.update_id, logon.login AS admin_login, closure.login AS owner_login,
       logon.modified AS logon_at, max(closure.modified) AS closed_at
FROM distinct_updates logon
JOIN distinct_updates closure
  ON closure.login = replace(logon.login, 'a-', '')
 AND closure.modified BETWEEN logon.modified - INTERVAL 168 HOURS AND logon.modified
WHERE contains(logon.login, 'a-') AND logon.last_logon = logon.modified
  AND (NOT closure.enabled OR closure.is_deleted)
GROUP BY ALL
