-- uses: posted_details
SELECT *, (SELECT count(*) FROM posted_details d WHERE d.ledger = h.ledger AND d.id = h.id) AS details_removed
FROM (
  SELECT 'financial' AS ledger, id, min(id) OVER (
    PARTITION BY voucherno, trandate, admno, acadyear, brid, moduleid, entrymode, crdr, typeofconcession, amount
  ) AS kept_id, amount
  FROM financialtran
  WHERE voucherno <> ''
  UNION ALL
  SELECT 'collection', id, min(id) OVER (
    PARTITION BY displayreceiptno, paiddate, admno, rollno, acadamicyear, financialyear, brid, moduleid, entrymode,
      inactive, amount
  ), amount
  FROM commonfeecollection
  WHERE displayreceiptno <> ''
) h
WHERE id <> kept_id
