-- uses: details
SELECT upload_id, document AS displayreceiptno, admno, rollno, trandate AS paiddate, f_name AS headname, transid,
  moduleid, headid, known_brid AS brid, amount
FROM details
WHERE ledger = 'collection'
