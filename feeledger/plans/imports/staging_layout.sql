-- uses: lines
SELECT entrymode, month_start, count(*) AS lines, count(DISTINCT admno) AS accounts, min(trandate) AS first_date,
  max(trandate) AS last_date, CAST(sum(gross) AS DECIMAL(29, 2)) AS amount
FROM lines
GROUP BY ALL
