-- uses: lines
SELECT upload_id, sr_no, voucherno, admno, trandate, entrymode, f_name, CAST(gross AS DECIMAL(29, 2)) AS amount
FROM lines
QUALIFY voucherno = '' OR upload_id = max(upload_id) OVER (PARTITION BY voucherno, admno, trandate)
