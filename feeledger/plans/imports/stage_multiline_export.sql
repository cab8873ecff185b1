-- uses: joined_texts as record_texts, staged_export
SELECT * EXCLUDE (uploaded_at) FROM staged_export
