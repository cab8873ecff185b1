-- uses: heads, posted_headers, posted_details
WITH grown AS (
  SELECT ledger, h.brid, trandate, false AS is_new, h.amount, count(d.amount) AS details, sum(d.amount) AS detail_amount
  FROM posted_headers h
  LEFT JOIN posted_details d USING (ledger, id)
  GROUP BY ledger, id, h.brid, trandate, h.amount
  UNION ALL
  SELECT h.ledger, coalesce(h.known_brid, 0), h.trandate, true, h.amount, count(d.amount), sum(d.amount)
  FROM headers h
  LEFT JOIN (FROM heads WHERE reason IS NULL) d USING (transid)
  GROUP BY h.ledger, transid, h.known_brid, h.trandate, h.amount
)
SELECT ledger, brid, CAST(date_trunc('month', trandate) AS DATE) AS month_start, count(*) AS headers,
  count(*) FILTER (is_new) AS new_headers, CAST(sum(amount) AS DECIMAL(29, 2)) AS amount,
  CAST(sum(details) AS BIGINT) AS details, CAST(coalesce(sum(detail_amount), 0) AS DECIMAL(29, 2)) AS detail_amount
FROM grown
GROUP BY ALL
