WITH used AS (
  SELECT upload_id, sr_no, count(*) AS n, lag(sr_no, 1, 0) OVER (PARTITION BY upload_id ORDER BY sr_no) AS previous
  FROM ledger_staging
  WHERE sr_no >= 1
  GROUP BY upload_id, sr_no
)
SELECT upload_id, previous + 1 AS from_sr_no, sr_no - 1 AS to_sr_no, 'missing' AS problem, CAST(0 AS BIGINT) AS lines
FROM used
WHERE sr_no > previous + 1
UNION ALL
SELECT upload_id, min(sr_no), max(sr_no), 'repeated', CAST(sum(n) AS BIGINT)
FROM (SELECT *, sr_no - row_number() OVER (PARTITION BY upload_id ORDER BY sr_no) AS run FROM used WHERE n > 1)
GROUP BY upload_id, run
