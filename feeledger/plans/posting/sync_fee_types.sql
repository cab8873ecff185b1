-- uses: synced_fee_types
SELECT * FROM synced_fee_types
