WITH cells AS (
    SELECT 'hr_roster' AS table_name, *
    FROM roster_values UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'directory_accounts', *
    FROM directory_values UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'role_baseline', *
    FROM baseline_values UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'contractor_list', *
    FROM contractor_values UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'reviewed_worklist', *
    FROM reviewed_values UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT * FROM (SELECT count(COLUMNS('enabled|password|last_|modified')) FROM prepare_accounts)
    UNPIVOT (readable FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count,
       count(*) - count(cell) AS missing_count,
       count(*) FILTER (cell <> trim(cell, $space)) AS padded_count,
       coalesce(count(cell) - max(readable), 0) AS unreadable_count,
       count(DISTINCT lower(trim(cell, $space))) AS distinct_count,
       max(length(cell)) AS max_length
FROM cells LEFT JOIN typed USING (column_name)
GROUP BY table_name, column_name
