-- uses: lines
WITH years AS (
  SELECT admno, acadyear, sum(paid_amount) AS paid
  FROM lines
  WHERE admno <> '' AND acadyear <> ''
  GROUP BY ALL
  HAVING bool_or(entrymode = 'DUE')
), members AS (
  SELECT admno, min(acadyear) AS cohort, count(*) OVER (PARTITION BY min(acadyear)) AS cohort_size
  FROM years
  GROUP BY admno
)
SELECT cohort, acadyear, cohort_size, count(*) AS billed, count(*) FILTER (paid > 0) AS paying,
  count(*) / cohort_size AS retention
FROM years
JOIN members USING (admno)
GROUP BY cohort, acadyear, cohort_size
