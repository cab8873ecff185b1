WITH billed AS (
  SELECT DISTINCT acadyear, program, f_name, admno
  FROM ledger_staging
  WHERE entrymode = 'DUE' AND acadyear <> '' AND program <> '' AND f_name <> '' AND admno <> ''
)
SELECT acadyear, program, f_name, admno, class_size, billed_members
FROM (SELECT DISTINCT acadyear, program, admno FROM billed)
JOIN (SELECT acadyear, program, count(DISTINCT admno) AS class_size FROM billed GROUP BY ALL) USING (acadyear, program)
JOIN (SELECT acadyear, program, f_name, count(*) AS billed_members FROM billed GROUP BY ALL) USING (acadyear, program)
ANTI JOIN billed USING (acadyear, program, f_name, admno)
WHERE billed_members >= 0.8 * class_size
