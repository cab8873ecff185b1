SELECT CAST(sum(amount) FILTER (entrymode = 0 AND crdr = 'D') AS DECIMAL(29, 2)) AS posted_due,
  CAST(sum(amount) FILTER (entrymode = 15 AND crdr = 'C' AND typeofconcession = 1) AS DECIMAL(29, 2))
    AS posted_concession,
  CAST(sum(amount) FILTER (entrymode = 15 AND crdr = 'C' AND typeofconcession = 2) AS DECIMAL(29, 2))
    AS posted_scholarship
FROM financialtran
