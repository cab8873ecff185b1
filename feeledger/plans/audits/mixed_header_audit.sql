-- uses: keyed_lines
SELECT ledger, upload_id, document, admno, rollno, trandate, list_sort(list(DISTINCT entrymode)) AS modes,
  count(DISTINCT branch_name) AS branch_count, count(DISTINCT acadyear) AS year_count,
  count(DISTINCT voucherno) AS voucher_count, count(*) AS lines
FROM keyed_lines
GROUP BY ALL
HAVING count(DISTINCT (entrymode, branch_name, acadyear, voucherno)) > 1
