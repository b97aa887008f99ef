WITH nights AS (
  SELECT r.suite_number, CAST(date_trunc('month', d) AS DATE) AS month
  FROM reservation r, LATERAL (SELECT unnest(generate_series(r.arrival, r.departure - 1, INTERVAL 1 DAY)) AS d) g
  WHERE r.departure > r.arrival
),
rooms AS (SELECT suite_number, substr(CAST(suite_number AS VARCHAR), 1, 1) AS floor FROM suite),
per_floor AS (SELECT floor, count(*) AS rooms FROM rooms GROUP BY floor),
sold AS (SELECT rooms.floor, n.month, count(*) AS booked FROM nights n JOIN rooms ON rooms.suite_number = n.suite_number GROUP BY rooms.floor, n.month)
SELECT s.floor, s.month, CAST(p.rooms AS BIGINT) AS rooms, CAST(s.booked AS BIGINT) AS booked_nights,
  CAST(p.rooms * (CAST(s.month + INTERVAL 1 MONTH AS DATE) - s.month) AS BIGINT) AS available_nights,
  s.booked / (p.rooms * (CAST(s.month + INTERVAL 1 MONTH AS DATE) - s.month)) AS occupancy
FROM sold s JOIN per_floor p ON p.floor = s.floor
