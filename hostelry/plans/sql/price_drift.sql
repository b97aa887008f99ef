SELECT r.id, r.suite_number, CAST(r.departure - r.arrival AS INTEGER) AS nights, r.sum,
  CAST(y.price * (r.departure - r.arrival) AS DECIMAL(18,4)) AS current_total,
  CAST(r.sum - y.price * (r.departure - r.arrival) AS DECIMAL(18,4)) AS difference
FROM reservation r JOIN suite s ON s.suite_number = r.suite_number JOIN suite_type y ON y.id = s.suite_type_id
WHERE r.sum <> CAST(y.price * (r.departure - r.arrival) AS DECIMAL(18,4))
