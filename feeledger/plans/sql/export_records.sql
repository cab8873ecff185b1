-- uses: record_texts
-- The records of the full exports as lists of fields, with their date, amounts and first fault.
WITH split AS (
  SELECT *,
    list_transform(
      regexp_extract_all(',' || text, ',((?:"(?:[^"]|"")*)?[^,]*)', 1),
      lambda x: replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(x, '^"([^"]|"")*"?', '')
    ) AS f
  FROM record_texts
), shaped AS (
  SELECT *, split_part(trim(f[2], ' '), ' ', 1) AS d, regexp_split_to_array(d, '[-/.]') AS p,
    CASE
      WHEN regexp_full_match(d, '\d{4}-\d\d?-\d\d?') THEN 'yyyy-M-d'
      WHEN regexp_full_match(d, '\d{4}/\d\d?/\d\d?') THEN 'yyyy/M/d'
      WHEN regexp_full_match(d, '\d\d?-\d\d?-\d{4}') THEN 'd-M-yyyy'
      WHEN regexp_full_match(d, '\d\d?\.\d\d?\.\d{4}') THEN 'd.M.yyyy'
      WHEN regexp_full_match(d, '\d\d?/\d\d?/\d{4}') THEN if(TRY_CAST(p[1] AS INT) > 12, 'd/M/yyyy', 'M/d/yyyy')
      WHEN regexp_full_match(d, '\d\d?/\d\d?/\d\d') THEN 'M/d/yy'
      WHEN regexp_full_match(d, '\d\d?-[A-Za-z]{3}-\d{4}') THEN 'd-MMM-yyyy'
      WHEN regexp_full_match(d, '\d\d?-[A-Za-z]{3}-\d\d') THEN 'd-MMM-yy'
    END AS form
  FROM split
), parts AS (
  SELECT *, CASE form[1] WHEN 'y' THEN p WHEN 'd' THEN [p[3], p[2], p[1]] WHEN 'M' THEN [p[3], p[1], p[2]] END AS ymd
  FROM shaped
), typed AS (
  SELECT *,
    CAST(try_strptime(
      CASE WHEN length(ymd[1]) = 4 THEN '' WHEN ymd[1] < '70' THEN '20' ELSE '19' END
        || nullif(ymd[1], '0000') || '-' || ymd[2] || '-' || ymd[3],
      ['%Y-%m-%d', '%Y-%b-%d']
    ) AS DATE) AS date,
    list_transform(f[18:26], lambda x: TRY_CAST(CASE
      WHEN trim(x, ' ') = '' THEN '0'
      WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN x END AS DECIMAL(12, 2))) AS amounts
  FROM parts
)
SELECT upload_id, uploaded_at, line_no, text, f, date, amounts, if(date IS NULL, 'unreadable', form) AS date_form,
  CASE
    WHEN len(f) <> 27 THEN 'fields'
    WHEN NOT regexp_full_match(f[1], ' *\d{1,18} *') THEN 'sr_no'
    WHEN date_form IN ('unreadable', 'd/M/yyyy') THEN 'date'
    WHEN list_count(amounts) < 9 THEN 'amount'
  END AS reason
FROM typed
