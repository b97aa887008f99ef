WITH q AS (
  SELECT DISTINCT seq, reservation_id,
    CASE WHEN regexp_full_match(trim(service_request_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(service_request_date), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(service_request_date), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(service_request_date), '%d.%m.%Y') AS DATE) END AS service_request_date
  FROM request_batch
)
SELECT q.seq, q.reservation_id, q.service_request_date, r.arrival, r.departure
FROM q JOIN reservation r ON r.id = q.reservation_id
WHERE q.service_request_date IS NOT NULL AND (q.service_request_date < r.arrival OR q.service_request_date > r.departure)
