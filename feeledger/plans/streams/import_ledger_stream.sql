-- uses: staged_export as ledger_staging, heads
SELECT ledger, upload_id, document, admno, rollno, trandate, coalesce(h.known_brid, 0) AS brid, h.amount,
  count(*) FILTER (reason IS NULL) AS details,
  CAST(sum(if(reason IS NULL, d.amount, 0)) AS DECIMAL(29, 2)) AS detail_amount
FROM headers h
JOIN heads d USING (ledger, upload_id, document, admno, rollno, trandate)
GROUP BY ALL
