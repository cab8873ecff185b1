-- uses: post_financials
WITH control AS (
  SELECT upload_id, unnest(['due', 'concession', 'scholarship']) AS measure, unnest(sums) AS control_total
  FROM (
    SELECT upload_id, [sum(due_amount), sum(concession_amount), sum(scholarship_amount)] AS sums FROM lines GROUP BY ALL
  )
), posted AS (
  SELECT upload_id, amount, CASE
    WHEN entrymode = 0 AND crdr = 'D' THEN 'due'
    WHEN entrymode = 15 AND crdr = 'C' THEN ['concession', 'scholarship'][typeofconcession] END AS measure
  FROM post_financials
)
SELECT upload_id, measure, CAST(control_total AS DECIMAL(29, 2)) AS control_total,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(29, 2)) AS posted_total, count(amount) AS headers,
  CAST(control_total - coalesce(sum(amount), 0) AS DECIMAL(29, 2)) AS gap
FROM control
LEFT JOIN posted USING (upload_id, measure)
GROUP BY upload_id, measure, control.control_total
