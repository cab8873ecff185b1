SELECT *, false AS added FROM feecategory
UNION ALL
SELECT *, true FROM (
  SELECT fee_category, unnest((SELECT list(id) FROM branches)) AS br_id
  FROM (SELECT DISTINCT fee_category FROM ledger_staging WHERE fee_category <> '')
  EXCEPT
  SELECT fee_category, br_id FROM feecategory
)
