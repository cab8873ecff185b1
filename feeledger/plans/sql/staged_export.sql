-- uses: export_records
-- The accepted records of the full exports, typed and cleaned.
SELECT upload_id, uploaded_at, line_no, TRY_CAST(f[1] AS BIGINT) AS sr_no, date AS trandate,
  f[3] AS acadyear, f[4] AS financialyear, f[5] AS category,
  CASE
    WHEN NOT regexp_full_match(f[6], '[A-Za-z]+') THEN f[6]
    WHEN upper(f[6]) = 'FUNDTRANSFER' THEN 'Fundtransfer'
    WHEN regexp_full_match(upper(f[6]), '(REV)?(RCPT|JV|PMT|DUE|SCHOLARSHIP|CONCESSION)') THEN upper(f[6])
    ELSE f[6]
  END AS entrymode,
  f[7] AS voucherno, f[8] AS rollno, f[9] AS admno, f[10] AS status, f[11] AS fee_category, f[12] AS branch_name,
  f[13] AS program, f[14] AS department, f[15] AS batch,
  coalesce(CASE WHEN regexp_full_match(f[16], ' *[+-]?(\d+\.?\d*|\.\d+)E\+\d+ *')
    THEN CAST(TRY_CAST(trim(f[16]) AS DECIMAL(38, 0)) AS VARCHAR) END, f[16]) AS receiptid,
  f[17] AS f_name, amounts[1] AS due_amount, amounts[2] AS paid_amount, amounts[3] AS concession_amount,
  amounts[4] AS scholarship_amount, amounts[5] AS rev_concession_amount, amounts[6] AS write_off_amount,
  amounts[7] AS adjusted_amount, amounts[8] AS refund_amount, amounts[9] AS fund_transfer_amount, f[27] AS remarks
FROM export_records
WHERE reason IS NULL
