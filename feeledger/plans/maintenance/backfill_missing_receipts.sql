-- uses: lines
SELECT upload_id, sr_no, voucherno, admno, trandate, f_name, coalesce(offers, 0) AS candidates,
  if(offers = 1, offer, NULL) AS filled_receiptid
FROM lines
LEFT JOIN (
  SELECT voucherno, admno, trandate, count(DISTINCT receiptid) AS offers, min(receiptid) AS offer
  FROM lines
  WHERE ledger = 'collection' AND receiptid <> '' AND voucherno <> ''
  GROUP BY ALL
) USING (voucherno, admno, trandate)
WHERE ledger = 'collection' AND receiptid = ''
