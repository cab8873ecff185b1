-- uses: heads
SELECT ledger, upload_id, document, admno, rollno, trandate, f_name, reason, branch_name, lines, first_sr_no, amount
FROM heads
WHERE reason IS NOT NULL
