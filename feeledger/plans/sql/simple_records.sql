-- The records of the simple exports, typed, or blanked out beside their first fault.
WITH split AS (
  SELECT upload_id, line_no,
    regexp_replace(if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text), '\r$', '') AS text,
    list_transform(
      regexp_extract_all(',' || text, ',((?:"(?:[^"]|"")*)?[^,]*)', 1),
      lambda x: replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(x, '^"([^"]|"")*"?', '')
    ) AS f
  FROM simple_export
  WHERE trim(text, ' ') <> ''
), typed AS (
  SELECT *,
    list_transform([f[2], f[6]], lambda x:
      CASE WHEN regexp_full_match(x, ' *\d{4}-\d\d?-\d\d? *') AND trim(x) >= '0001'
        THEN TRY_CAST(x AS DATE) END) AS dates,
    list_transform(f[7:11], lambda x: TRY_CAST(CASE
      WHEN trim(x, ' ') = '' THEN '0'
      WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN x END AS DECIMAL(15, 2))) AS amounts
  FROM split
), judged AS (
  SELECT *, CASE
    WHEN len(f) <> 11 THEN 'fields'
    WHEN (dates[1] IS NULL AND trim(f[2], ' ') <> '') OR (dates[2] IS NULL AND trim(f[6], ' ') <> '') THEN 'date'
    WHEN list_count(amounts) < 5 THEN 'amount' END AS reason
  FROM typed
)
SELECT upload_id, line_no, r.reason, a.f[1] AS voucher_number, a.dates[1] AS trans_date, a.f[3] AS admission_number,
  a.f[4] AS display_receipt_number, a.f[5] AS roll_number, a.dates[2] AS paid_date, a.amounts[1] AS due_amount,
  a.amounts[2] AS paid_amount, a.amounts[3] AS concession, a.amounts[4] AS scholarship, a.amounts[5] AS refund
FROM judged r
LEFT JOIN (FROM judged WHERE reason IS NULL) a USING (upload_id, line_no)
