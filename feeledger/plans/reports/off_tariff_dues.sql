-- uses: lines
WITH dues AS (
  FROM lines WHERE entrymode = 'DUE' AND f_name <> ''
), tariffs AS (
  SELECT acadyear, program, fee_category, f_name, due_amount AS tariff
  FROM dues
  GROUP BY acadyear, program, fee_category, f_name, due_amount
  QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY acadyear, program, fee_category, f_name)
)
SELECT upload_id, sr_no, admno, acadyear, f_name, due_amount, tariff,
  CAST(due_amount - tariff AS DECIMAL(29, 2)) AS difference
FROM dues
JOIN tariffs USING (acadyear, program, fee_category, f_name)
WHERE due_amount <> tariff
