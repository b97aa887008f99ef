SELECT r.id AS reservation_id, s.id AS service_id, DATE '2024-01-02' AS service_request_date
FROM reservation r CROSS JOIN (SELECT DISTINCT id FROM service WHERE id IN (1, 2, 3)) s
