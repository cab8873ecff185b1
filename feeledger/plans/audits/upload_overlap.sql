-- uses: lines
WITH contents AS (
  SELECT DISTINCT upload_id, trandate, [entrymode, voucherno, admno, receiptid, f_name] AS texts,
    list_value(*COLUMNS('_amount$')) AS amounts
  FROM lines
  WHERE voucherno <> ''
)
SELECT *, shared / (SELECT count(*) FROM contents WHERE upload_id = later_upload) AS share_of_later
FROM (
  SELECT a.upload_id AS earlier_upload, b.upload_id AS later_upload, count(*) AS shared
  FROM contents a
  JOIN contents b USING (trandate, texts, amounts)
  WHERE a.upload_id < b.upload_id
  GROUP BY ALL
)
