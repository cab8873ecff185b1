-- uses: account_days
SELECT admno, d.trandate AS debit_date, c.trandate AS credit_date,
  CAST(least(d.debit_end, c.credit_end) - greatest(d.debit_end - d.debit, c.credit_end - c.credit) AS DECIMAL(29, 2))
    AS amount,
  CAST(c.trandate - d.trandate AS INT) AS days
FROM account_days d
JOIN account_days c USING (admno)
WHERE amount > 0
