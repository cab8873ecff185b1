-- uses: lines
WITH amounts AS (
  SELECT voucherno, admno, trandate, upload_id, f_name, CAST(sum(gross) AS DECIMAL(29, 2)) AS amount
  FROM lines
  WHERE voucherno <> ''
  GROUP BY ALL
), resent AS (
  SELECT *, lag(upload_id) OVER (PARTITION BY voucherno, admno, trandate ORDER BY upload_id) AS previous_upload_id
  FROM (SELECT DISTINCT voucherno, admno, trandate, upload_id FROM amounts)
  QUALIFY previous_upload_id IS NOT NULL
), later AS (
  FROM resent JOIN amounts USING (voucherno, admno, trandate, upload_id)
), earlier AS (
  FROM resent
  JOIN (SELECT * RENAME (upload_id AS previous_upload_id) FROM amounts)
    USING (voucherno, admno, trandate, previous_upload_id)
)
SELECT voucherno, admno, trandate, upload_id, f_name, previous_upload_id,
  CASE WHEN earlier.amount IS NULL THEN 'added' WHEN later.amount IS NULL THEN 'removed' ELSE 'changed' END
    AS change_kind,
  earlier.amount AS old_amount, later.amount AS new_amount
FROM earlier
FULL JOIN later USING (voucherno, admno, trandate, upload_id, f_name, previous_upload_id)
WHERE earlier.amount IS DISTINCT FROM later.amount
