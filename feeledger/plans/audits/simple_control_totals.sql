-- uses: simple_records
SELECT upload_id, count(*) AS total_records,
  CAST(sum(due_amount) AS DECIMAL(29, 2)) AS total_due,
  CAST(sum(paid_amount) AS DECIMAL(29, 2)) AS total_paid,
  CAST(sum(concession) AS DECIMAL(29, 2)) AS total_concession,
  CAST(sum(scholarship) AS DECIMAL(29, 2)) AS total_scholarship,
  CAST(sum(refund) AS DECIMAL(29, 2)) AS total_refund
FROM simple_records
WHERE reason IS NULL
GROUP BY ROLLUP (upload_id)
