-- The stored headers of both ledgers under common names.
SELECT 'financial' AS ledger, id, admno, brid, trandate, acadyear, amount FROM financialtran
UNION ALL
SELECT 'collection', id, admno, brid, paiddate, acadamicyear, amount FROM commonfeecollection
