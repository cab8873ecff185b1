-- uses: joined_lines
SELECT * EXCLUDE (uploaded_at, record),
  list_transform(
    regexp_extract_all(',' || record, ',((?:"(?:[^"]|"")*)?[^,]*)', 1),
    lambda x: replace(regexp_extract(x, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(x, '^"([^"]|"")*"?', '')
  ) AS fields
FROM joined_lines
