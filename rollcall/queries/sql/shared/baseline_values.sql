SELECT CASE WHEN trim(COLUMNS(*), $space) NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan')
            THEN COLUMNS(*) END
FROM role_baseline
