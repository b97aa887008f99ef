SELECT s.suite_number, substr(CAST(s.suite_number AS VARCHAR), 1, 1) AS floor, y.capacity, y.name, y.price,
  p.rooms_count, p.beds_count, p.suite_variant
FROM suite s JOIN suite_type y ON s.suite_type_id = y.id JOIN suite_type_spec p ON y.id = p.suite_type_id
