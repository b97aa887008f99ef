WITH b AS (
  SELECT DISTINCT client_passport, suite_number,
    CASE WHEN regexp_full_match(trim(arrival), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(arrival), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(arrival), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(arrival), '%d.%m.%Y') AS DATE) END AS arrival,
    CASE WHEN regexp_full_match(trim(departure), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(departure), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(departure), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(departure), '%d.%m.%Y') AS DATE) END AS departure
  FROM booking_batch
),
p AS (SELECT DISTINCT * FROM b WHERE client_passport IS NOT NULL AND suite_number IS NOT NULL AND arrival IS NOT NULL AND departure IS NOT NULL),
f AS (
  SELECT p.client_passport, p.suite_number, p.arrival, p.departure, count(r.id) AS n, min(r.id) AS id, min(r.sum) AS sum
  FROM p LEFT JOIN reservation r ON r.client_passport = p.client_passport AND r.suite_number = p.suite_number
    AND r.arrival = p.arrival AND r.departure = p.departure
  GROUP BY p.client_passport, p.suite_number, p.arrival, p.departure
)
SELECT f.client_passport, f.suite_number, f.arrival, f.departure,
  CASE WHEN f.n = 1 THEN f.id END AS id, CASE WHEN f.n = 1 THEN f.sum END AS sum,
  CASE WHEN f.n = 1 THEN y.price END AS price,
  CASE WHEN f.n = 1 THEN 'ok' WHEN f.n = 0 THEN 'not_found' ELSE 'ambiguous' END AS outcome
FROM f LEFT JOIN suite s ON s.suite_number = f.suite_number LEFT JOIN suite_type y ON y.id = s.suite_type_id
