SELECT y.id AS suite_type_id, y.name, CAST(date_trunc('month', r.arrival) AS DATE) AS arrival_month,
  CAST(count(*) AS BIGINT) AS stays, CAST(sum(r.departure - r.arrival) AS BIGINT) AS nights,
  CAST(sum(r.sum) AS DECIMAL(28,4)) AS booked_total
FROM reservation r JOIN suite s ON s.suite_number = r.suite_number JOIN suite_type y ON y.id = s.suite_type_id
GROUP BY y.id, y.name, CAST(date_trunc('month', r.arrival) AS DATE)
