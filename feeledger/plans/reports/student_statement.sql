-- uses: lines
SELECT admno, trandate, voucherno, entrymode, row_number() OVER so_far AS entry_no,
  CAST(sum(greatest(net, 0)) AS DECIMAL(29, 2)) AS debit, CAST(sum(greatest(-net, 0)) AS DECIMAL(29, 2)) AS credit,
  CAST(sum(sum(net)) OVER so_far AS DECIMAL(29, 2)) AS balance
FROM lines
GROUP BY admno, trandate, voucherno, entrymode
WINDOW so_far AS (PARTITION BY admno ORDER BY trandate, voucherno, entrymode)
