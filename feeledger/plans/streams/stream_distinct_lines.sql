-- uses: lines
SELECT DISTINCT trandate, entrymode, voucherno, admno, receiptid, f_name, COLUMNS('_amount$') FROM lines
