SELECT a.id, a.suite_number, CAST(count(*) AS BIGINT) AS overlapping_stays,
  CAST(sum(least(a.departure, b.departure) - greatest(a.arrival, b.arrival)) AS BIGINT) AS shared_nights
FROM reservation a JOIN reservation b
  ON a.suite_number = b.suite_number AND a.id <> b.id AND a.arrival <= b.departure AND b.arrival <= a.departure
GROUP BY a.id, a.suite_number
