SELECT s.suite_number, s.suite_type_id,
  CASE WHEN s.suite_type_id IS NULL THEN 'no_category'
       WHEN NOT EXISTS (SELECT 1 FROM suite_type y WHERE y.id = s.suite_type_id) THEN 'unknown_category'
       ELSE 'no_layout' END AS reason,
  (s.suite_type_id IS NOT NULL AND EXISTS (SELECT 1 FROM suite_type y WHERE y.id = s.suite_type_id)) AS priceable
FROM suite s
WHERE NOT EXISTS (
  SELECT 1 FROM suite_type y JOIN suite_type_spec p ON p.suite_type_id = y.id WHERE y.id = s.suite_type_id)
