WITH rooms AS (
  SELECT s.suite_number, y.price FROM (SELECT * FROM suite ORDER BY suite_number LIMIT 2) s
  LEFT JOIN suite_type y ON y.id = s.suite_type_id
),
pairs AS (
  SELECT row_number() OVER (ORDER BY c.passport_number, r.suite_number) AS k, c.passport_number, r.suite_number, r.price
  FROM client c CROSS JOIN rooms r
)
SELECT CAST(k AS BIGINT) AS k, passport_number AS client_passport, suite_number,
  CAST(DATE '2024-01-01' + to_months(CAST((k - 1) % 12 AS INTEGER)) AS DATE) AS arrival,
  CAST(DATE '2024-01-01' + to_months(CAST((k - 1) % 12 AS INTEGER)) + INTERVAL 4 DAY AS DATE) AS departure,
  'CASH' AS payment_option, CAST(price * 4 AS DECIMAL(18,4)) AS sum
FROM pairs
