SELECT r.id, r.client_passport, r.suite_number, substr(CAST(s.suite_number AS VARCHAR), 1, 1) AS floor,
  r.arrival, r.departure, r.payment_option, r.sum, y.price, y.capacity, p.rooms_count, p.beds_count, p.suite_variant
FROM reservation r JOIN suite s ON r.suite_number = s.suite_number
JOIN suite_type y ON s.suite_type_id = y.id JOIN suite_type_spec p ON y.id = p.suite_type_id
