-- uses: export_records
SELECT upload_id, line_no, reason, text AS line_text FROM export_records WHERE reason IS NOT NULL
