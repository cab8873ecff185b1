-- uses: lines
SELECT upload_id, voucherno, trandate,
  CAST(sum(greatest(-fund_transfer_amount, 0)) AS DECIMAL(29, 2)) AS moved_out,
  CAST(sum(greatest(fund_transfer_amount, 0)) AS DECIMAL(29, 2)) AS moved_in,
  CAST(sum(fund_transfer_amount) AS DECIMAL(29, 2)) AS difference, count(*) AS lines, count(DISTINCT admno) AS accounts
FROM lines
WHERE entrymode = 'Fundtransfer'
GROUP BY ALL
HAVING difference <> 0
