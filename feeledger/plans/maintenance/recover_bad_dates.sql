-- uses: lines
WITH vouchers AS (
  SELECT upload_id, voucherno, admno, trandate,
    CASE
      WHEN trandate = DATE '1970-01-01' THEN 'epoch'
      WHEN trandate > CAST(max(uploaded_at) AS DATE) THEN 'after_upload'
    END AS problem,
    min(sr_no) AS first_sr_no, count(*) AS lines
  FROM lines
  GROUP BY upload_id, voucherno, admno, trandate
), placed AS (
  SELECT *, lag(if(problem IS NULL, trandate, NULL) IGNORE NULLS) OVER in_file AS earlier,
    lead(if(problem IS NULL, trandate, NULL) IGNORE NULLS) OVER in_file AS later
  FROM vouchers
  WINDOW in_file AS (PARTITION BY upload_id ORDER BY first_sr_no, trandate, voucherno, admno)
)
SELECT * EXCLUDE (earlier, later), greatest(earlier, later) AS proposed_date,
  coalesce(earlier = later, false) AS neighbours_agree
FROM placed
WHERE problem IS NOT NULL
