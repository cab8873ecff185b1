-- uses: lines
-- The module id of each staged fee head.
SELECT f_name, max(moduleid) AS moduleid
FROM (SELECT DISTINCT f_name FROM lines)
LEFT JOIN fee_modules ON module_name = CASE
  WHEN contains(f_name, 'Fine') THEN 'academicmisc' WHEN contains(f_name, 'Mess') THEN 'hostel' ELSE 'academic' END
GROUP BY f_name
