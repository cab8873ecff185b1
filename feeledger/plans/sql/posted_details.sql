-- The stored details of both ledgers under common names; `id` is the header's.
SELECT 'financial' AS ledger, financialtranid AS id, headid, coalesce(head_name, '') AS head_name, brid, crcd, amount
FROM financialtrandetail
UNION ALL
SELECT 'collection', receiptid, headid, coalesce(headname, ''), brid, NULL, amount FROM commonfeecollectionheadwise
