-- Staged lines with blanks filled, and the sums of their amounts.
SELECT *,
  paid_amount + adjusted_amount + refund_amount + fund_transfer_amount AS collection_part,
  due_amount + concession_amount + scholarship_amount + rev_concession_amount + write_off_amount AS financial_part,
  collection_part + financial_part AS gross,
  2 * (due_amount + rev_concession_amount + refund_amount) - gross AS net,
  CAST(date_trunc('month', trandate) AS DATE) AS month_start,
  CASE
    WHEN entrymode IN ('RCPT', 'JV', 'PMT', 'REVRCPT', 'REVJV', 'REVPMT', 'Fundtransfer') THEN 'collection'
    WHEN entrymode IN ('DUE', 'SCHOLARSHIP', 'CONCESSION', 'REVDUE', 'REVSCHOLARSHIP', 'REVCONCESSION') THEN 'financial'
  END AS ledger
FROM (
  SELECT upload_id, uploaded_at, sr_no, trandate,
    coalesce(COLUMNS('year$|category$|mode$|^(voucher|roll|adm)no$|_name$|^receiptid$'), ''),
    coalesce(COLUMNS('^(status|program|department|batch|remarks)$'), ''),
    CAST(coalesce(COLUMNS('_amount$'), 0) AS DECIMAL(12, 2))
  FROM ledger_staging
)
