-- uses: simple_financial_trans, simple_fee_collection
SELECT u.*,
  (SELECT count(*) FROM simple_financial_trans t WHERE t.upload_id = u.upload_id) AS financial_rows,
  (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(29, 2)) FROM simple_financial_trans t
    WHERE t.upload_id = u.upload_id)
    AS financial_amount,
  (SELECT count(*) FROM simple_fee_collection t WHERE t.upload_id = u.upload_id) AS collection_rows,
  (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(29, 2)) FROM simple_fee_collection t WHERE t.upload_id = u.upload_id)
    AS collection_amount
FROM (
  SELECT upload_id, count(line_no) - count(reason) AS total_records, count(reason) AS rejected,
    CAST(sum(due_amount) AS DECIMAL(29, 2)) AS total_due, CAST(sum(paid_amount) AS DECIMAL(29, 2)) AS total_paid,
    CAST(sum(concession) AS DECIMAL(29, 2)) AS total_concession,
    CAST(sum(scholarship) AS DECIMAL(29, 2)) AS total_scholarship, CAST(sum(refund) AS DECIMAL(29, 2)) AS total_refund
  FROM (SELECT DISTINCT upload_id FROM simple_export)
  LEFT JOIN simple_records USING (upload_id)
  GROUP BY ALL
) u
