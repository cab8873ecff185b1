-- uses: staged_export
SELECT * EXCLUDE (uploaded_at) FROM staged_export
