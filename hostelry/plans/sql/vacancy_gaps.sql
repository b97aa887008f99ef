WITH stays AS (
  SELECT suite_number, arrival, departure FROM reservation WHERE suite_number IS NOT NULL AND arrival < departure
),
span AS (SELECT suite_number, min(arrival) AS lo, max(departure) AS hi FROM stays GROUP BY suite_number),
nights AS (
  SELECT s.suite_number, CAST(n AS DATE) AS night
  FROM span s, LATERAL (SELECT unnest(generate_series(s.lo, s.hi - 1, INTERVAL 1 DAY)) AS n) g
),
occupied AS (
  SELECT DISTINCT r.suite_number, CAST(n AS DATE) AS night
  FROM stays r, LATERAL (SELECT unnest(generate_series(r.arrival, r.departure - 1, INTERVAL 1 DAY)) AS n) g
),
free AS (
  SELECT n.suite_number, n.night FROM nights n
  WHERE NOT EXISTS (SELECT 1 FROM occupied o WHERE o.suite_number = n.suite_number AND o.night = n.night)
),
runs AS (
  SELECT suite_number, night, night - CAST(row_number() OVER (PARTITION BY suite_number ORDER BY night) AS INTEGER) AS grp
  FROM free
)
SELECT suite_number, min(night) AS first_free_night, max(night) AS last_free_night, CAST(count(*) AS BIGINT) AS nights
FROM runs GROUP BY suite_number, grp
