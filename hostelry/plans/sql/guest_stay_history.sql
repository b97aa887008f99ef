SELECT r.client_passport, CAST(count(*) AS BIGINT) AS stays,
  CAST(sum(r.departure - r.arrival) AS BIGINT) AS nights,
  CAST(sum(r.sum) AS DECIMAL(28,4)) AS booked_total,
  min(r.arrival) AS first_arrival, max(r.departure) AS last_departure,
  bool_or(EXISTS (SELECT 1 FROM client c WHERE c.passport_number = r.client_passport)) AS known_guest
FROM reservation r GROUP BY r.client_passport
