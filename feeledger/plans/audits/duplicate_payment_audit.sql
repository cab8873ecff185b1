-- uses: lines
SELECT *, lag(receiptid) OVER alike AS earlier_receiptid, lag(trandate) OVER alike AS earlier_date
FROM (
  SELECT DISTINCT admno, receiptid, trandate, CAST(sum(paid_amount) AS DECIMAL(29, 2)) AS amount
  FROM lines
  WHERE entrymode = 'RCPT' AND receiptid <> '' AND admno NOT IN ('', 'SUSPENSE')
  GROUP BY upload_id, admno, receiptid, trandate
  HAVING amount > 0
)
WINDOW alike AS (PARTITION BY admno, amount ORDER BY trandate, receiptid)
QUALIFY earlier_receiptid <> receiptid AND trandate - earlier_date <= 3
