-- uses: simple_records
SELECT upload_id, voucher_number, trans_date, admission_number,
  CAST(sum(due_amount + paid_amount + concession + scholarship + refund) AS DECIMAL(29, 2)) AS amount
FROM simple_records
WHERE reason IS NULL AND voucher_number IN ('DUE', 'SCHOLARSHIP', 'CONCESSION')
GROUP BY ALL
