-- uses: heads, synced_fee_types
-- The detail rows of both ledgers.
SELECT heads.*, moduleid, headid
FROM heads
JOIN head_modules USING (f_name)
JOIN (SELECT f_name, br_id AS known_brid, max(id) AS headid FROM synced_fee_types GROUP BY ALL)
  USING (f_name, known_brid)
WHERE reason IS NULL
