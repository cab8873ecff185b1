-- uses: staged_export
WITH findings AS (
  SELECT 'unknown_branch' AS finding, branch_name AS found_value, *
  FROM staged_export ANTI JOIN (FROM branches WHERE branch_name <> '') USING (branch_name)
  UNION ALL
  SELECT 'unrouted_mode', entrymode, * FROM staged_export
  WHERE NOT regexp_full_match(entrymode, '(REV)?(RCPT|JV|PMT|DUE|SCHOLARSHIP|CONCESSION)|Fundtransfer')
  UNION ALL
  SELECT 'new_head', f_name, * FROM staged_export ANTI JOIN feetypes USING (f_name) WHERE f_name <> ''
  UNION ALL
  SELECT 'new_category', fee_category, * FROM staged_export ANTI JOIN feecategory USING (fee_category)
  WHERE fee_category <> ''
)
SELECT upload_id, finding, found_value, count(*) AS lines, min(line_no) AS first_line,
  CAST(sum(list_sum(list_value(*COLUMNS('_amount$')))) AS DECIMAL(29, 2)) AS amount
FROM findings
GROUP BY ALL
