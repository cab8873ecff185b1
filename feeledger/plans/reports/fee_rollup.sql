-- uses: lines
SELECT CAST(4 - bit_count(grouping(acadyear, branch_name, department, program)) AS INT) AS depth,
  acadyear, branch_name, department, program, count(*) AS lines, count(DISTINCT admno) FILTER (admno <> '') AS accounts,
  CAST(sum(due_amount) AS DECIMAL(29, 2)) AS due,
  CAST(sum(paid_amount) AS DECIMAL(29, 2)) AS paid,
  CAST(sum(concession_amount) AS DECIMAL(29, 2)) AS concession,
  CAST(sum(scholarship_amount) AS DECIMAL(29, 2)) AS scholarship,
  CAST(sum(refund_amount) AS DECIMAL(29, 2)) AS refund
FROM lines
GROUP BY ROLLUP (acadyear, branch_name, department, program)
HAVING count(*) > 0
