-- uses: lines
SELECT *, CAST(sum(due) OVER so_far AS DECIMAL(29, 2)) AS due_known,
  CAST(sum(paid) OVER so_far AS DECIMAL(29, 2)) AS paid_known
FROM (
  SELECT month_start, CAST(date_trunc('month', uploaded_at) AS DATE) AS arrival_month,
    CAST(date_diff('month', month_start, arrival_month) AS INT) AS lag_months, count(*) AS lines,
    CAST(sum(due_amount) AS DECIMAL(29, 2)) AS due, CAST(sum(paid_amount) AS DECIMAL(29, 2)) AS paid
  FROM lines
  GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY month_start ORDER BY arrival_month)
