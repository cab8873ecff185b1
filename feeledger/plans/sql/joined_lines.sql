-- The records of the full exports when lines are joined for as long as a quote is open.
WITH counted AS (
  SELECT upload_id, uploaded_at, line_no, regexp_replace(line_text, '\r$', '') AS text,
    len(string_split(text, '"')) - 1 AS quotes
  FROM ledger_export
  WHERE line_no > 6
), started AS (
  SELECT *, (sum(quotes) OVER (PARTITION BY upload_id ORDER BY line_no) - quotes) % 2 = 0 AS starts FROM counted
), placed AS (
  SELECT *, max(line_no) FILTER (starts) OVER (PARTITION BY upload_id ORDER BY line_no) AS first_line FROM started
)
SELECT upload_id, min(uploaded_at) AS uploaded_at, first_line, max(line_no) AS last_line, sum(quotes) % 2 = 0 AS closed,
  string_agg(text, chr(10) ORDER BY line_no) AS record
FROM placed
GROUP BY ALL
HAVING trim(record, ' ') <> ''
