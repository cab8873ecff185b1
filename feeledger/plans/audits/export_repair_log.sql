-- uses: staged_export
SELECT *
FROM (
  SELECT upload_id, line_no,
    unnest([
      'entrymode', 'receiptid', 'due_amount', 'paid_amount', 'concession_amount', 'scholarship_amount',
      'rev_concession_amount', 'write_off_amount', 'adjusted_amount', 'refund_amount', 'fund_transfer_amount'
    ]) AS field,
    unnest([f[6], f[16]] || f[18:26]) AS written,
    unnest([entrymode, receiptid] || CAST(amounts AS VARCHAR[])) AS staged
  FROM export_records
  JOIN staged_export USING (upload_id, line_no)
)
WHERE if(
  field LIKE '%amount',
  TRY_CAST(written AS DECIMAL(38, 20)) <> TRY_CAST(staged AS DECIMAL(38, 20)),
  written <> staged
)
