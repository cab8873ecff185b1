-- uses: detail_head_audit
SELECT if(right_headid IS NULL, 'open', 'repaired') AS outcome, * FROM detail_head_audit
