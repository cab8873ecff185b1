-- uses: posted_headers, posted_details
WITH once AS (
  SELECT 'financial' AS ledger, financialtranid AS id, amount FROM (SELECT DISTINCT * FROM financialtrandetail)
  UNION ALL
  SELECT 'collection', receiptid, amount FROM (SELECT DISTINCT * FROM commonfeecollectionheadwise)
)
SELECT ledger, id AS header_id, posted.details - kept.details AS details_removed,
  CAST(posted.amount - kept.amount AS DECIMAL(29, 2)) AS amount_removed
FROM posted_headers h
JOIN (SELECT ledger, id, count(*) AS details, sum(amount) AS amount FROM once GROUP BY ALL) kept USING (ledger, id)
JOIN (SELECT ledger, id, count(*) AS details, sum(amount) AS amount FROM posted_details GROUP BY ALL) posted
  USING (ledger, id)
WHERE posted.details > kept.details AND kept.amount = h.amount
