WITH branch_merges AS (
  SELECT id AS removed_id, max(id) OVER (PARTITION BY branch_name) AS kept_id, branch_name AS name
  FROM branches
  WHERE branch_name <> ''
), merges AS (
  SELECT 'branches' AS master, * FROM branch_merges
  UNION ALL
  SELECT 'fee_modules', moduleid, max(moduleid) OVER (PARTITION BY module_name), module_name
  FROM fee_modules
  WHERE module_name <> ''
  UNION ALL
  SELECT 'feetypes', id, max(id) OVER (PARTITION BY f_name, coalesce(b.kept_id, br_id)), f_name
  FROM feetypes
  LEFT JOIN branch_merges b ON b.removed_id = br_id
  WHERE f_name <> '' AND br_id IS NOT NULL
), posted AS (
  SELECT false AS is_detail, brid, moduleid, NULL AS headid, amount FROM financialtran
  UNION ALL
  SELECT false, brid, moduleid, NULL, amount FROM commonfeecollection
  UNION ALL
  SELECT true, brid, moduleid, headid, amount FROM financialtrandetail
  UNION ALL
  SELECT true, brid, moduleid, headid, amount FROM commonfeecollectionheadwise
), referring AS (
  SELECT unnest(['branches', 'fee_modules', 'feetypes']) AS master, unnest([brid, moduleid, headid]) AS removed_id,
    is_detail, amount
  FROM posted
)
SELECT master, removed_id, kept_id, name,
  count(*) FILTER (NOT is_detail) AS headers,
  CAST(coalesce(sum(amount) FILTER (NOT is_detail), 0) AS DECIMAL(29, 2)) AS header_amount,
  count(*) FILTER (is_detail) AS details,
  CAST(coalesce(sum(amount) FILTER (is_detail), 0) AS DECIMAL(29, 2)) AS detail_amount
FROM merges
LEFT JOIN referring USING (master, removed_id)
WHERE removed_id <> kept_id
GROUP BY ALL
