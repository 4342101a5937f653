SELECT * FROM access_master ANTI JOIN resolve_reviewed USING (name)
UNION ALL
SELECT * FROM resolve_reviewed
