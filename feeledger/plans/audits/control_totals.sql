-- uses: lines
SELECT upload_id, count(*) AS total_records,
  CAST(sum(due_amount) AS DECIMAL(29, 2)) AS total_due,
  CAST(sum(paid_amount) AS DECIMAL(29, 2)) AS total_paid,
  CAST(sum(concession_amount) AS DECIMAL(29, 2)) AS total_concession,
  CAST(sum(scholarship_amount) AS DECIMAL(29, 2)) AS total_scholarship,
  CAST(sum(refund_amount) AS DECIMAL(29, 2)) AS total_refund
FROM lines
GROUP BY ROLLUP (upload_id)
