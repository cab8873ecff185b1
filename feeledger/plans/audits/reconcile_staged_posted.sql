-- uses: heads
WITH staged AS (
  SELECT upload_id, CAST(sum(gross) AS DECIMAL(29, 2)) AS staged_amount,
    CAST(sum(if(ledger = 'collection', collection_part, 0)) AS DECIMAL(29, 2)) AS collection_amount,
    CAST(sum(if(ledger = 'financial', financial_part, 0)) AS DECIMAL(29, 2)) AS financial_amount,
    CAST(sum(if(ledger IS NULL, gross, 0)) AS DECIMAL(29, 2)) AS unrouted_amount,
    CAST(sum(CASE ledger WHEN 'collection' THEN financial_part WHEN 'financial' THEN collection_part ELSE 0 END)
      AS DECIMAL(29, 2)) AS other_family_amount
  FROM lines
  GROUP BY ALL
)
SELECT staged.*,
  CAST(sum(if(reason = 'unknown_branch', amount, 0)) AS DECIMAL(29, 2)) AS unknown_branch_amount,
  CAST(sum(if(reason = 'blank_head', amount, 0)) AS DECIMAL(29, 2)) AS blank_head_amount,
  CAST(coalesce(sum(amount) FILTER (reason IS NULL), 0) AS DECIMAL(29, 2)) AS detail_amount
FROM staged
LEFT JOIN heads USING (upload_id)
GROUP BY ALL
