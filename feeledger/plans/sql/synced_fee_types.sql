-- uses: head_modules
-- The fee head master after it is topped up from the staged lines.
WITH known AS (
  SELECT m.*, (SELECT max(seq_id) FROM feetypes t WHERE t.f_name = m.f_name) AS given
  FROM head_modules m
  WHERE f_name <> ''
), numbered AS (
  SELECT f_name, moduleid, CAST(coalesce(given, (SELECT coalesce(max(seq_id), 0) FROM feetypes)
    + row_number() OVER (PARTITION BY given IS NULL ORDER BY lower(f_name), f_name)) AS INT) AS seq_id
  FROM known
)
SELECT *, false AS added FROM feetypes
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM feetypes) + row_number() OVER (ORDER BY seq_id, f_name, br_id),
  1, f_name, 1, br_id, seq_id, f_name, moduleid, true
FROM (SELECT *, unnest((SELECT list(id) FROM branches)) AS br_id FROM numbered)
ANTI JOIN feetypes USING (f_name, br_id)
