SELECT q.id, q.service_request_date, s.service_name, s.service_price
FROM service_request q JOIN service s ON q.service_id = s.id
