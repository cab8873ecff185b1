-- uses: lines
SELECT admno, min(trandate) AS first_date, max(trandate) AS last_date,
  coalesce(last(rollno ORDER BY seen, rollno) FILTER (rollno <> ''), '') AS rollno,
  coalesce(last(status ORDER BY seen, status) FILTER (status <> ''), '') AS status,
  coalesce(last(fee_category ORDER BY seen, fee_category) FILTER (fee_category <> ''), '') AS fee_category,
  coalesce(last(branch_name ORDER BY seen, branch_name) FILTER (branch_name <> ''), '') AS branch_name,
  coalesce(last(program ORDER BY seen, program) FILTER (program <> ''), '') AS program,
  coalesce(last(batch ORDER BY seen, batch) FILTER (batch <> ''), '') AS batch
FROM (SELECT *, struct_pack(trandate, upload_id, sr_no) AS seen FROM lines WHERE admno <> '')
GROUP BY admno
