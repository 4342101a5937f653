WITH entries AS (SELECT DISTINCT name, login FROM resolve_reviewed)
SELECT *, 'not_on_roster' AS doubt FROM entries ANTI JOIN prepare_hr USING (name)
UNION ALL
SELECT *, 'entered_for_several_names' FROM entries QUALIFY count(*) OVER (PARTITION BY login) > 1
UNION ALL
SELECT *, 'belongs_to_another' FROM entries ANTI JOIN access_master USING (name, login)
WHERE login IN (SELECT login FROM access_master)
UNION ALL
SELECT *, 'disabled' FROM entries
WHERE login IN (SELECT login FROM prepare_accounts WHERE NOT enabled)
