-- uses: lines
SELECT DISTINCT admno, receiptid, f_name, p.trandate AS paid_date, p.paid_amount,
  r.trandate AS reversed_date, r.paid_amount AS reversed_amount
FROM lines p
JOIN lines r USING (admno, receiptid, f_name)
WHERE p.entrymode = 'RCPT' AND r.entrymode = 'REVRCPT' AND receiptid <> '' AND r.trandate - p.trandate BETWEEN 0 AND 30
