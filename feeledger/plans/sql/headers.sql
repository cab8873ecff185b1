-- uses: keyed_lines, head_modules
-- The headers of both ledgers, with every lookup resolved from their lead line.
SELECT ledger, upload_id, document, admno, rollno, trandate, sums.amount, sums.typeofconcession,
  l.acadyear, l.financialyear, l.branch_name, l.entrymode AS mode_name, m.moduleid, code.entrymodeno,
  coalesce(code.crdr, '') AS crdr,
  (SELECT max(id) FROM branches b WHERE b.branch_name = l.branch_name AND b.branch_name <> '') AS known_brid,
  left(sha256(concat_ws('|', strlen(document), strlen(admno),
    ledger, upload_id, document, admno, rollno, trandate)), 32)
    AS transid
FROM (
  SELECT ledger, upload_id, document, admno, rollno, trandate, CAST(sum(amount) AS DECIMAL(29, 2)) AS amount,
    CASE WHEN sum(concession_amount) > 0 THEN 1 WHEN sum(scholarship_amount) > 0 THEN 2 END AS typeofconcession
  FROM keyed_lines
  GROUP BY ALL
) sums
JOIN (FROM keyed_lines WHERE place = 1) l USING (ledger, upload_id, document, admno, rollno, trandate)
JOIN head_modules m USING (f_name)
LEFT JOIN (
  FROM entry_modes
  QUALIFY row_number() OVER (PARTITION BY entry_modename ORDER BY entrymodeno DESC NULLS LAST, crdr DESC NULLS LAST) = 1
) code ON code.entry_modename
  = if(l.entrymode IN ('REVSCHOLARSHIP', 'REVCONCESSION'), 'SCHOLARSHIPREV/REVCONCESSION', l.entrymode)
