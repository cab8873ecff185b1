-- uses: simple_records
SELECT upload_id, display_receipt_number, admission_number, roll_number, paid_date,
  CAST(sum(due_amount + paid_amount + concession + scholarship + refund) AS DECIMAL(29, 2)) AS amount
FROM simple_records
WHERE reason IS NULL AND voucher_number NOT IN ('DUE', 'SCHOLARSHIP', 'CONCESSION')
GROUP BY ALL
