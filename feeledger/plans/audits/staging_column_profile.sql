WITH counted AS (
  SELECT column_name, value, count(*) AS n, CASE
    WHEN column_name IN ('acadyear', 'financialyear') THEN 15
    WHEN column_name IN ('fee_category', 'branch_name', 'program', 'department', 'batch') THEN 100
    WHEN column_name IN ('f_name', 'remarks') THEN 255
    ELSE 50 END AS width
  FROM ledger_staging UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    acadyear, financialyear, category, entrymode, voucherno, rollno, admno, status, fee_category, branch_name,
    program, department, batch, receiptid, f_name, remarks
  ))
  GROUP BY ALL
)
SELECT column_name,
  CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS null_count,
  CAST(sum(if(value = '', n, 0)) AS BIGINT) AS empty_count,
  count(*) FILTER (value <> '') AS distinct_count,
  CAST(coalesce(max(length(value)), 0) AS INT) AS max_length,
  first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
  max(if(value <> '', n, 0)) AS top_count,
  CAST(sum(if(length(value) > width, n, 0)) AS BIGINT) AS too_long
FROM (SELECT column_name FROM (DESCRIBE ledger_staging) WHERE column_type = 'VARCHAR')
LEFT JOIN counted USING (column_name)
GROUP BY ALL
