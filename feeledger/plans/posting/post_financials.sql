-- uses: headers
SELECT upload_id, document AS voucherno, trandate, admno, transid, moduleid, amount, crdr, acadyear,
  coalesce(entrymodeno, 0) AS entrymode, coalesce(known_brid, 0) AS brid, typeofconcession
FROM headers
WHERE ledger = 'financial'
