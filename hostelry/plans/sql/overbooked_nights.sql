WITH nights AS (
  SELECT r.suite_number, CAST(d AS DATE) AS night
  FROM reservation r, LATERAL (SELECT unnest(generate_series(r.arrival, r.departure - 1, INTERVAL 1 DAY)) AS d) g
  WHERE r.departure > r.arrival AND r.suite_number IS NOT NULL
)
SELECT suite_number, night, CAST(count(*) AS BIGINT) AS stays FROM nights GROUP BY suite_number, night HAVING count(*) > 1
