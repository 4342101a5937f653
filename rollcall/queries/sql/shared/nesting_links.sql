SELECT DISTINCT lower(trim(group_name, $space)) AS source, lower(trim(piece, $space)) AS target
FROM (SELECT *, unnest(string_split(member_of, ',')) AS piece FROM group_nesting)
WHERE target <> ''
  AND trim(group_name, $space) NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan')
  AND trim(member_of, $space) NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan')
