SELECT CAST(3 - bit_count(grouping(acadyear, brid, moduleid)) AS INT) AS depth, acadyear, brid, moduleid,
  count(*) AS details,
  CAST(sum(if(crcd = 'D', amount, 0)) AS DECIMAL(29, 2)) AS debit,
  CAST(sum(if(crcd = 'C', amount, 0)) AS DECIMAL(29, 2)) AS credit,
  CAST(sum(if(crcd IN ('D', 'C'), 0, amount)) AS DECIMAL(29, 2)) AS unclassified,
  CAST(debit - credit AS DECIMAL(29, 2)) AS balance
FROM (
  SELECT d.*, coalesce(h.acadyear, '') AS acadyear
  FROM financialtrandetail d
  LEFT JOIN financialtran h ON h.id = d.financialtranid
)
GROUP BY ROLLUP (acadyear, brid, moduleid)
HAVING count(*) > 0
