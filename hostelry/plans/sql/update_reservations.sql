WITH RECURSIVE p AS (
  SELECT c.*, k.id AS known_id, s.suite_number AS known_suite, y.price,
    (SELECT min(x.seq) FROM stay_change x WHERE x.reservation_id = c.reservation_id) AS first_seq
  FROM stay_change c
  LEFT JOIN (SELECT DISTINCT id FROM reservation) k ON k.id = c.reservation_id
  LEFT JOIN suite s ON s.suite_number = c.suite_number
  LEFT JOIN suite_type y ON y.id = s.suite_type_id
),
r AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN known_id IS NULL THEN 'unknown_reservation' END,
    CASE WHEN seq > first_seq THEN 'repeated_change' END,
    CASE WHEN payment_option NOT IN ('CASH', 'CARD') THEN 'domain' END,
    CASE WHEN NOT (arrival < departure) THEN 'date_order' END,
    CASE WHEN suite_number IS NOT NULL AND known_suite IS NULL THEN 'unknown_suite' END,
    CASE WHEN known_suite IS NOT NULL AND price IS NULL THEN 'unpriced' END
  ], lambda x: x IS NOT NULL)) AS pre
  FROM p
),
cand AS (
  SELECT r.*, EXISTS (SELECT 1 FROM reservation s WHERE s.suite_number = r.suite_number AND s.id <> r.reservation_id
      AND ((s.arrival <= r.arrival AND r.arrival <= s.departure) OR (s.arrival <= r.departure AND r.departure <= s.departure))) AS stored_clash
  FROM r WHERE len(pre) = 0
),
free AS (SELECT *, row_number() OVER (PARTITION BY suite_number ORDER BY seq) AS rn FROM cand WHERE NOT stored_clash),
walk AS (
  SELECT suite_number, rn, seq, true AS ok, [{'a': arrival, 'd': departure}] AS taken FROM free WHERE rn = 1
  UNION ALL
  SELECT f.suite_number, f.rn, f.seq, v.ok,
    CASE WHEN v.ok THEN list_append(w.taken, {'a': f.arrival, 'd': f.departure}) ELSE w.taken END
  FROM walk w JOIN free f ON f.suite_number = w.suite_number AND f.rn = w.rn + 1,
  LATERAL (SELECT len(list_filter(w.taken, lambda x: (x.a <= f.arrival AND f.arrival <= x.d) OR (x.a <= f.departure AND f.departure <= x.d))) = 0 AS ok) v
),
o AS (
  SELECT r.*, CASE WHEN len(r.pre) > 0 THEN array_to_string(r.pre, ',') WHEN NOT coalesce(w.ok, false) THEN 'conflict' END AS rules
  FROM r LEFT JOIN walk w ON w.seq = r.seq
)
SELECT seq, rules IS NULL AS accepted, rules, reservation_id, suite_number, arrival, departure, payment_option,
  CASE WHEN rules IS NULL THEN CAST(price * (departure - arrival) AS DECIMAL(18,4)) END AS sum
FROM o
