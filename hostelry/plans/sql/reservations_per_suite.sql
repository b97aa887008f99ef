SELECT s.suite_number, y.capacity, CAST(count(r.client_passport) AS BIGINT) AS reservation_quantity
FROM reservation r
JOIN suite s ON s.suite_number = r.suite_number
JOIN suite_type y ON y.id = s.suite_type_id
GROUP BY s.suite_number, y.capacity
