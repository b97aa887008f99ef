SELECT s.id AS service_id, s.service_name, CAST(count(*) AS BIGINT) AS requests,
  min(q.service_request_date) AS first_date, max(q.service_request_date) AS last_date,
  CAST(count(*) * s.service_price AS DECIMAL(18,4)) AS revenue
FROM service_request q JOIN service s ON s.id = q.service_id
GROUP BY s.id, s.service_name, s.service_price
