-- uses: lines
WITH listed AS (
  SELECT 'branches' AS lookup, nullif(branch_name, '') AS name, id FROM branches
  UNION ALL SELECT 'fee_modules', module_name, moduleid FROM fee_modules
  UNION ALL SELECT 'entry_modes', entry_modename, entrymodeno FROM entry_modes
), used AS (
  SELECT unnest(['branches', 'fee_modules', 'entry_modes']) AS lookup, unnest([
    branch_name,
    CASE WHEN f_name LIKE '%Fine%' THEN 'academicmisc' WHEN f_name LIKE '%Mess%' THEN 'hostel' ELSE 'academic' END,
    if(entrymode IN ('REVSCHOLARSHIP', 'REVCONCESSION'), 'SCHOLARSHIPREV/REVCONCESSION', entrymode)
  ]) AS name
  FROM lines
  WHERE ledger IS NOT NULL
)
SELECT lookup, name, if(count(id) = 0, 'unlisted', 'ambiguous') AS problem, count(DISTINCT id) AS ids,
  max(id) AS chosen_id, lines
FROM (SELECT lookup, name, count(*) AS lines FROM used GROUP BY ALL)
LEFT JOIN listed USING (lookup, name)
GROUP BY lookup, name, lines
HAVING ids <> 1
