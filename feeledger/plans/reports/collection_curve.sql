-- uses: lines
WITH months AS (
  SELECT branch_name, acadyear, month_start,
    CAST(sum(due_amount) AS DECIMAL(29, 2)) AS due,
    CAST(sum(paid_amount) AS DECIMAL(29, 2)) AS paid,
    CAST(sum(sum(due_amount)) OVER so_far AS DECIMAL(29, 2)) AS due_to_date,
    CAST(sum(sum(paid_amount)) OVER so_far AS DECIMAL(29, 2)) AS paid_to_date
  FROM lines
  GROUP BY branch_name, acadyear, month_start
  WINDOW so_far AS (PARTITION BY branch_name, acadyear ORDER BY month_start)
)
SELECT *,
  CASE WHEN due_to_date > 0 THEN CAST(paid_to_date AS DOUBLE) / CAST(due_to_date AS DOUBLE) END AS collected_share,
  (
    SELECT CAST(sum(paid) AS DECIMAL(29, 2)) FROM months e
    WHERE e.branch_name = m.branch_name AND e.month_start + INTERVAL 1 YEAR = m.month_start
  ) AS paid_year_before
FROM months m
