-- uses: headers
SELECT upload_id, document AS displayreceiptno, admno, rollno, trandate AS paiddate, transid, moduleid, amount,
  coalesce(known_brid, 0) AS brid, acadyear AS acadamicyear, financialyear, entrymodeno AS entrymode,
  CAST(starts_with(nullif(mode_name, 'Fundtransfer'), 'REV') AS INT) AS inactive
FROM headers
WHERE ledger = 'collection'
