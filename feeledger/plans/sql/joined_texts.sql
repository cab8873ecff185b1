-- The records of the full exports, in the shape of `record_texts`, when a quoted field may hold line breaks.
WITH marked AS (
  SELECT upload_id, uploaded_at, line_no, regexp_replace(line_text, '\r$', '') AS text,
    regexp_extract_all(',' || text, ',((?:"(?:[^"]|"")*)?[^,]*)', 1) AS alone,
    regexp_extract_all(',"' || text, ',((?:"(?:[^"]|"")*)?[^,]*)', 1) AS continued,
    regexp_matches(text, '^[ "]*\d') AS numbered,
    numbered AND regexp_full_match(alone[-1], '"([^"]|"")*') AS opens,
    opens OR numbered AND len(alone) = 27 AS starts,
    NOT regexp_full_match(continued[-1], '"([^"]|"")*') AS closes
  FROM ledger_export
  WHERE line_no NOT BETWEEN 1 AND 6
), spans AS (
  SELECT upload_id, line_no AS first_line, lead(line_no) OVER in_order AS last_line
  FROM marked
  WHERE starts OR closes
  WINDOW in_order AS (PARTITION BY upload_id ORDER BY line_no)
  QUALIFY opens AND NOT lead(starts) OVER in_order
), joined AS (
  SELECT s.upload_id, min(uploaded_at) AS uploaded_at, first_line, last_line,
    string_agg(text, chr(10) ORDER BY line_no) AS record
  FROM spans s
  JOIN marked m ON m.upload_id = s.upload_id AND line_no BETWEEN first_line AND last_line
  GROUP BY ALL
  HAVING len(regexp_extract_all(',' || record, ',((?:"(?:[^"]|"")*)?[^,]*)', 1)) = 27
)
SELECT upload_id, uploaded_at, first_line AS line_no, record AS text FROM joined
UNION ALL
SELECT m.upload_id, m.uploaded_at, line_no, text
FROM marked m
ANTI JOIN joined j ON m.upload_id = j.upload_id AND line_no BETWEEN first_line AND last_line
WHERE trim(text, ' ') <> ''
