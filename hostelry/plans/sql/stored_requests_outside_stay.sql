SELECT q.id, q.reservation_id, q.service_request_date, r.arrival, r.departure
FROM service_request q JOIN reservation r ON r.id = q.reservation_id
WHERE q.service_request_date < r.arrival OR q.service_request_date > r.departure
