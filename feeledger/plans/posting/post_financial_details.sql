-- uses: details
SELECT upload_id, document AS voucherno, trandate, admno, f_name AS head_name, transid, moduleid, amount, headid,
  crdr AS crcd, known_brid AS brid
FROM details
WHERE ledger = 'financial'
