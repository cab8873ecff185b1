-- uses: simple_financial_trans, simple_fee_collection
SELECT table_name, entry_date, count(*) AS row_count, count(DISTINCT upload_id) AS uploads,
  CAST(sum(amount) AS DECIMAL(29, 2)) AS amount
FROM (
  SELECT 'financial_trans' AS table_name, trans_date AS entry_date, upload_id, amount FROM simple_financial_trans
  UNION ALL
  SELECT 'common_fee_collection', paid_date, upload_id, amount FROM simple_fee_collection
)
GROUP BY ALL
