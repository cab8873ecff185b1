-- uses: staged_export as ledger_staging, heads
WITH posted AS (
  SELECT upload_id, ledger || ' header' AS kind, amount FROM headers
  UNION ALL
  SELECT upload_id, ledger || ' detail', amount FROM heads WHERE reason IS NULL
), uploads AS (
  SELECT upload_id, count(line_no) - count(reason) AS total_records, count(reason) AS rejected,
    CAST(sum(amounts[1]) FILTER (reason IS NULL) AS DECIMAL(29, 2)) AS total_due,
    CAST(sum(amounts[2]) FILTER (reason IS NULL) AS DECIMAL(29, 2)) AS total_paid,
    CAST(sum(amounts[3]) FILTER (reason IS NULL) AS DECIMAL(29, 2)) AS total_concession,
    CAST(sum(amounts[4]) FILTER (reason IS NULL) AS DECIMAL(29, 2)) AS total_scholarship,
    CAST(sum(amounts[8]) FILTER (reason IS NULL) AS DECIMAL(29, 2)) AS total_refund
  FROM (SELECT DISTINCT upload_id FROM ledger_export)
  LEFT JOIN export_records USING (upload_id)
  GROUP BY ALL
)
SELECT uploads.*,
  count(*) FILTER (kind = 'collection header') AS collection_headers,
  CAST(sum(if(kind = 'collection header', amount, 0)) AS DECIMAL(29, 2)) AS collection_amount,
  count(*) FILTER (kind = 'collection detail') AS collection_details,
  CAST(sum(if(kind = 'collection detail', amount, 0)) AS DECIMAL(29, 2)) AS collection_detail_amount,
  count(*) FILTER (kind = 'financial header') AS financial_headers,
  CAST(sum(if(kind = 'financial header', amount, 0)) AS DECIMAL(29, 2)) AS financial_amount,
  count(*) FILTER (kind = 'financial detail') AS financial_details,
  CAST(sum(if(kind = 'financial detail', amount, 0)) AS DECIMAL(29, 2)) AS financial_detail_amount
FROM uploads
LEFT JOIN posted USING (upload_id)
GROUP BY ALL
