-- uses: lines
SELECT upload_id, entrymode, amount_column, if(ledger IS NULL, 'unrouted', 'other_family') AS reason,
  count(*) AS lines, CAST(sum(value) AS DECIMAL(29, 2)) AS amount, min(sr_no) AS first_sr_no
FROM lines UNPIVOT (value FOR amount_column IN (COLUMNS('_amount$')))
WHERE value <> 0
  AND ledger IS DISTINCT FROM
    if(regexp_matches(amount_column, '^(paid|adjusted|refund|fund)'), 'collection', 'financial')
GROUP BY ALL
