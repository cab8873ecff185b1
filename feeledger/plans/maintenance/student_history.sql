-- uses: lines
WITH days AS (
  SELECT admno, trandate, status, fee_category, branch_name, [status, fee_category, branch_name] AS state
  FROM lines
  WHERE admno <> ''
  QUALIFY row_number() OVER (PARTITION BY admno, trandate ORDER BY upload_id DESC, sr_no DESC, state DESC) = 1
)
SELECT admno, CAST(row_number() OVER by_date AS INT) AS version, trandate AS valid_from,
  lead(trandate) OVER by_date AS valid_to, status, fee_category, branch_name
FROM (FROM days QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY admno ORDER BY trandate))
WINDOW by_date AS (PARTITION BY admno ORDER BY trandate)
