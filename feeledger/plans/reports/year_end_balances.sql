-- uses: lines
SELECT admno, acadyear,
  CAST(sum(sum(net)) OVER so_far - sum(net) AS DECIMAL(29, 2)) AS opening,
  CAST(sum(due_amount) AS DECIMAL(29, 2)) AS charged,
  CAST(sum(concession_amount + scholarship_amount + write_off_amount - rev_concession_amount) AS DECIMAL(29, 2))
    AS reduced,
  CAST(sum(collection_part - refund_amount) AS DECIMAL(29, 2)) AS collected,
  CAST(sum(refund_amount) AS DECIMAL(29, 2)) AS refunded,
  CAST(sum(sum(net)) OVER so_far AS DECIMAL(29, 2)) AS closing
FROM lines
GROUP BY admno, acadyear
WINDOW so_far AS (PARTITION BY admno ORDER BY acadyear)
