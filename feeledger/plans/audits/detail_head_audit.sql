-- uses: posted_details
SELECT *, (SELECT max(id) FROM feetypes WHERE coalesce(f_name, '') = head_name AND br_id = brid) AS right_headid
FROM (
  SELECT ledger, headid, head_name, brid,
    CASE
      WHEN t.id IS NULL THEN 'unknown_id'
      WHEN coalesce(f_name, '') <> head_name THEN 'other_head'
      WHEN br_id IS DISTINCT FROM brid THEN 'other_branch'
    END AS problem,
    count(*) AS details, CAST(sum(amount) AS DECIMAL(29, 2)) AS amount
  FROM posted_details
  LEFT JOIN feetypes t ON t.id = headid
  GROUP BY ALL
)
WHERE problem IS NOT NULL
