-- uses: posted_headers, posted_details
SELECT ledger, id AS header_id,
  CASE WHEN h.amount IS NULL THEN 'no_header' WHEN d.amount IS NULL THEN 'no_details' ELSE 'amount_differs' END
    AS problem,
  h.amount AS header_amount, coalesce(details, 0) AS details,
  CAST(coalesce(d.amount, 0) AS DECIMAL(29, 2)) AS detail_amount
FROM posted_headers h
FULL JOIN (SELECT ledger, id, count(*) AS details, sum(amount) AS amount FROM posted_details GROUP BY ALL) d
  USING (ledger, id)
WHERE h.amount IS DISTINCT FROM d.amount
