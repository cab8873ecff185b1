-- uses: lines
-- The lines that a ledger takes, with their header's key and their place among its lines.
SELECT *,
  row_number() OVER (
    PARTITION BY ledger, upload_id, document, admno, rollno, trandate
    ORDER BY sr_no, entrymode, branch_name, f_name, acadyear, financialyear
  ) AS place
FROM (
  SELECT * REPLACE (if(ledger = 'collection', rollno, '') AS rollno),
    if(ledger = 'collection', receiptid, voucherno) AS document,
    if(ledger = 'collection', collection_part, financial_part) AS amount
  FROM lines
  WHERE ledger IS NOT NULL
)
