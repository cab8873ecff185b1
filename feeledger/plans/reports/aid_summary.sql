-- uses: lines
SELECT acadyear, category, fee_category, count(*) AS accounts, count(*) FILTER (granted > 0) AS aided,
  CAST(sum(billed) AS DECIMAL(29, 2)) AS due, CAST(sum(granted) AS DECIMAL(29, 2)) AS aid,
  CASE WHEN due > 0 THEN CAST(aid AS DOUBLE) / CAST(due AS DOUBLE) END AS aid_share,
  CAST(list_sort(list(granted) FILTER (granted > 0))[(aided + 1) // 2] AS DECIMAL(29, 2)) AS median_aid
FROM (
  SELECT acadyear, category, fee_category, admno, sum(due_amount) AS billed,
    sum(concession_amount + scholarship_amount - rev_concession_amount) AS granted
  FROM lines
  WHERE admno <> ''
  GROUP BY ALL
)
GROUP BY acadyear, category, fee_category
