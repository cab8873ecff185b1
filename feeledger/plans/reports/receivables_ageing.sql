-- uses: account_days
SELECT admno, CAST(sum(remainder) AS DECIMAL(29, 2)) AS outstanding,
  CAST(sum(if(age <= 30, remainder, 0)) AS DECIMAL(29, 2)) AS days_0_30,
  CAST(sum(if(age BETWEEN 31 AND 90, remainder, 0)) AS DECIMAL(29, 2)) AS days_31_90,
  CAST(sum(if(age BETWEEN 91 AND 365, remainder, 0)) AS DECIMAL(29, 2)) AS days_91_365,
  CAST(sum(if(age > 365, remainder, 0)) AS DECIMAL(29, 2)) AS days_over_365,
  min(trandate) AS oldest_open
FROM (
  SELECT admno, trandate, DATE '2024-06-30' - trandate AS age,
    least(debit, debit_end - max(credit_end) OVER (PARTITION BY admno)) AS remainder
  FROM account_days
  WHERE age >= 0
)
WHERE remainder > 0
GROUP BY admno
