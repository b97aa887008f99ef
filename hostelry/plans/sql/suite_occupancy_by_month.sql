WITH nights AS (
  SELECT r.id, r.suite_number, CAST(date_trunc('month', d) AS DATE) AS month
  FROM reservation r, LATERAL (SELECT unnest(generate_series(r.arrival, r.departure - 1, INTERVAL 1 DAY)) AS d) g
  WHERE r.departure > r.arrival
)
SELECT suite_number, month, CAST(count(*) AS BIGINT) AS occupied_nights, CAST(count(DISTINCT id) AS BIGINT) AS stays
FROM nights GROUP BY suite_number, month
