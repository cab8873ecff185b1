SELECT id, admno, paiddate, amount, CAST(total AS DECIMAL(29, 2)) AS running_total,
  CAST(CAST(100 * (total + 500000) AS HUGEINT) // 100000000
    - CAST(100 * (total - abs(amount) + 500000) AS HUGEINT) // 100000000 AS BIGINT) AS hits
FROM (SELECT *, sum(abs(amount)) OVER (ORDER BY id) AS total FROM commonfeecollection)
WHERE hits > 0
