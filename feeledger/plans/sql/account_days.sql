-- uses: lines
-- Each account's debit and credit per day, and their totals so far.
SELECT *, sum(debit) OVER so_far AS debit_end, sum(credit) OVER so_far AS credit_end
FROM (SELECT admno, trandate, sum(greatest(net, 0)) AS debit, sum(greatest(-net, 0)) AS credit FROM lines GROUP BY ALL)
WINDOW so_far AS (PARTITION BY admno ORDER BY trandate)
