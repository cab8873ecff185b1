-- uses: posted_headers, posted_details
SELECT coalesce(h.acadyear, '') AS acadyear, d.brid, head_name,
  CAST(sum(if(crcd = 'D', d.amount, 0)) AS DECIMAL(29, 2)) AS demand,
  CAST(sum(if(crcd = 'C', d.amount, 0)) AS DECIMAL(29, 2)) AS relief,
  CAST(sum(if(ledger = 'collection', d.amount, 0)) AS DECIMAL(29, 2)) AS collected,
  CAST(demand - relief - collected AS DECIMAL(29, 2)) AS remaining,
  count(DISTINCT admno) FILTER (admno <> '') AS accounts
FROM posted_details d
JOIN posted_headers h USING (ledger, id)
GROUP BY 1, 2, 3
