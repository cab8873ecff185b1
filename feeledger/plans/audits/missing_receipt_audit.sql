-- uses: lines
SELECT upload_id, admno, rollno, trandate, min(sr_no) AS first_sr_no, count(*) AS lines,
  count(DISTINCT voucherno) AS vouchers, CAST(sum(collection_part) AS DECIMAL(29, 2)) AS amount
FROM lines
WHERE ledger = 'collection' AND receiptid = ''
GROUP BY ALL
