-- uses: staged_export as ledger_staging, heads
WITH new_categories AS (
  SELECT *, unnest((SELECT list(id) FROM branches)) AS br_id
  FROM (SELECT fee_category, min(upload_id) AS upload_id FROM lines WHERE fee_category <> '' GROUP BY ALL)
), new_heads AS (
  SELECT *, unnest((SELECT list(id) FROM branches)) AS br_id
  FROM (SELECT f_name, min(upload_id) AS upload_id FROM lines WHERE f_name <> '' GROUP BY ALL)
), stored AS (
  SELECT 'feecategory' AS name, NULL AS upload_id, NULL AS amount FROM feecategory
  UNION ALL SELECT 'feetypes', NULL, NULL FROM feetypes
  UNION ALL SELECT 'feecategory', upload_id, NULL FROM new_categories ANTI JOIN feecategory USING (fee_category, br_id)
  UNION ALL SELECT 'feetypes', upload_id, NULL FROM new_heads ANTI JOIN feetypes USING (f_name, br_id)
  UNION ALL SELECT if(ledger = 'financial', 'financialtran', 'commonfeecollection'), upload_id, amount FROM headers
  UNION ALL
  SELECT if(ledger = 'financial', 'financialtrandetail', 'commonfeecollectionheadwise'), upload_id, amount
  FROM heads
  WHERE reason IS NULL
), readings AS (
  SELECT run, unnest([
    'feecategory', 'feetypes', 'commonfeecollection', 'commonfeecollectionheadwise',
    'financialtran', 'financialtrandetail'
  ]) AS table_name
  FROM (SELECT unnest([1, 2, 3]) AS run)
), seen AS (
  SELECT *, unnest(if(upload_id = (SELECT max(upload_id) FROM ledger_export), [2, 3], [1, 2, 3])) AS run FROM stored
)
SELECT r.run, table_name, count(name) AS row_count,
  CAST(if(table_name LIKE 'fee%', NULL, coalesce(sum(amount), 0)) AS DECIMAL(29, 2)) AS amount
FROM readings r
LEFT JOIN seen s ON s.run = r.run AND name = table_name
GROUP BY r.run, table_name
