WITH stays AS (
  SELECT CAST(date_trunc('month', arrival) AS DATE) AS month, count(*) AS stays, sum(sum) AS booked
  FROM reservation GROUP BY 1
),
services AS (
  SELECT CAST(date_trunc('month', q.service_request_date) AS DATE) AS month, count(*) AS requests, sum(s.service_price) AS services
  FROM service_request q LEFT JOIN service s ON s.id = q.service_id GROUP BY 1
)
SELECT coalesce(a.month, b.month) AS month, CAST(coalesce(a.stays, 0) AS BIGINT) AS stays,
  CAST(coalesce(a.booked, 0) AS DECIMAL(28,4)) AS booked_total, CAST(coalesce(b.requests, 0) AS BIGINT) AS requests,
  CAST(coalesce(b.services, 0) AS DECIMAL(28,4)) AS services_total,
  CAST(coalesce(a.booked, 0) + coalesce(b.services, 0) AS DECIMAL(28,4)) AS total
FROM stays a FULL JOIN services b ON a.month = b.month
WHERE coalesce(a.month, b.month) IS NOT NULL
