-- uses: lines
WITH entries AS (
  SELECT entrymode, receiptid, admno, trandate, CAST(sum(collection_part) AS DECIMAL(29, 2)) AS amount
  FROM lines
  WHERE ledger = 'collection'
  GROUP BY ALL
)
SELECT r.*, o.trandate AS original_date, o.amount AS original_amount,
  CASE WHEN o.amount IS NULL THEN 'unmatched' WHEN o.amount = -r.amount THEN 'cancels' ELSE 'differs' END AS outcome
FROM (FROM entries WHERE entrymode LIKE 'REV%') r
LEFT JOIN (FROM entries WHERE receiptid <> '') o
  ON r.entrymode = 'REV' || o.entrymode AND r.receiptid = o.receiptid AND r.admno = o.admno AND r.trandate >= o.trandate
QUALIFY row_number() OVER (PARTITION BY r.entrymode, r.receiptid, r.admno, r.trandate ORDER BY o.trandate DESC) = 1
