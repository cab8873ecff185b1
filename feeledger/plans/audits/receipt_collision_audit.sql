-- uses: lines
SELECT receiptid, count(DISTINCT admno) AS accounts, count(DISTINCT voucherno) AS vouchers,
  min(trandate) AS first_date, max(trandate) AS last_date, CAST(sum(collection_part) AS DECIMAL(29, 2)) AS amount,
  regexp_full_match(receiptid, '\d{12,}') AND trim(receiptid[7:], '0') = '' AS looks_rounded
FROM lines
WHERE ledger = 'collection' AND entrymode <> 'Fundtransfer' AND receiptid <> ''
GROUP BY receiptid
HAVING accounts > 1
