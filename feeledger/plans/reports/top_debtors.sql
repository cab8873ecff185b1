-- uses: lines
SELECT branch_name, acadyear,
  CAST(row_number() OVER (PARTITION BY branch_name, acadyear ORDER BY owed DESC, admno) AS INT) AS place,
  admno, owed, CAST(owed AS DOUBLE) / CAST(sum(owed) OVER (PARTITION BY branch_name, acadyear) AS DOUBLE) AS share
FROM (SELECT branch_name, acadyear, admno, CAST(sum(net) AS DECIMAL(29, 2)) AS owed FROM lines GROUP BY ALL)
WHERE owed > 0
QUALIFY place <= 10
