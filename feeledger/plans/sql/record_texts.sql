-- The records of the full exports when every line is one.
SELECT upload_id, uploaded_at, line_no, regexp_replace(line_text, '\r$', '') AS text
FROM ledger_export
WHERE line_no NOT BETWEEN 1 AND 6 AND trim(text, ' ') <> ''
