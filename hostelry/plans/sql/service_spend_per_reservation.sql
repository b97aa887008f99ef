WITH per AS (
  SELECT q.reservation_id, count(*) AS requests, sum(s.service_price) AS services
  FROM service_request q LEFT JOIN service s ON s.id = q.service_id GROUP BY q.reservation_id
)
SELECT r.id, r.client_passport, CAST(coalesce(per.requests, 0) AS BIGINT) AS requests,
  CAST(coalesce(per.services, 0) AS DECIMAL(28,4)) AS services_total, r.sum,
  CAST(r.sum + coalesce(per.services, 0) AS DECIMAL(28,4)) AS grand_total
FROM reservation r LEFT JOIN per ON per.reservation_id = r.id
