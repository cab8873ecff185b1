SELECT *,
  CAST(sum(day_amount) OVER (PARTITION BY brid, date_trunc('month', paiddate) ORDER BY paiddate) AS DECIMAL(29, 2))
    AS month_to_date,
  CAST(sum(day_amount) OVER (PARTITION BY brid ORDER BY paiddate RANGE INTERVAL 29 DAYS PRECEDING) AS DECIMAL(29, 2))
    AS last_30_days
FROM (
  SELECT brid, paiddate, branch_name, count(*) AS headers,
    CAST(sum(if(inactive = 0, amount, 0)) AS DECIMAL(29, 2)) AS ordinary_amount,
    CAST(sum(if(inactive = 1, amount, 0)) AS DECIMAL(29, 2)) AS reversal_amount,
    CAST(sum(if(inactive IN (0, 1), 0, amount)) AS DECIMAL(29, 2)) AS other_amount,
    CAST(sum(amount) AS DECIMAL(29, 2)) AS day_amount
  FROM commonfeecollection
  LEFT JOIN branches b ON b.id = brid
  GROUP BY ALL
)
