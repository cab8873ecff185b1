-- uses: lines
SELECT branch_name, trandate, count(*) AS lines, CAST(sum(collection_part) AS DECIMAL(29, 2)) AS amount,
  count(*) FILTER (late) AS late_lines, CAST(sum(if(late, collection_part, 0)) AS DECIMAL(29, 2)) AS late_amount
FROM (SELECT *, CAST(uploaded_at AS DATE) - trandate > 45 AS late FROM lines WHERE ledger = 'collection')
GROUP BY ALL
