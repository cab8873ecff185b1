-- uses: lines
SELECT admno, count(*) AS lines, CAST(sum(net) AS DECIMAL(29, 2)) AS balance,
  max(trandate) AS last_date, last_paid_date,
  CAST(sum(paid_amount) FILTER (pays AND trandate = last_paid_date) AS DECIMAL(29, 2)) AS last_paid_amount
FROM (
  SELECT *, max(trandate) FILTER (pays) OVER (PARTITION BY admno) AS last_paid_date
  FROM (SELECT *, entrymode = 'RCPT' AND paid_amount > 0 AS pays FROM lines)
)
GROUP BY admno, last_paid_date
