-- uses: export_records
SELECT upload_id, date_form, count(*) AS records,
  count(*) FILTER (date_form LIKE 'M/%' AND day(date) <= 12 AND day(date) <> month(date)) AS ambiguous,
  count(*) FILTER (date > CAST(uploaded_at AS DATE)) AS after_upload, min(date) AS first_date, max(date) AS last_date
FROM export_records
WHERE len(f) = 27
GROUP BY ALL
