-- uses: headers
-- Each header's fee heads, and the reason if one gets no detail row.
SELECT ledger, upload_id, document, admno, rollno, trandate, f_name, h.branch_name, h.known_brid, h.transid, h.crdr,
  CASE WHEN h.known_brid IS NULL THEN 'unknown_branch' WHEN f_name = '' THEN 'blank_head' END AS reason,
  count(*) AS lines, min(sr_no) AS first_sr_no, CAST(sum(l.amount) AS DECIMAL(29, 2)) AS amount
FROM keyed_lines l
JOIN headers h USING (ledger, upload_id, document, admno, rollno, trandate)
GROUP BY ALL
