WITH RECURSIVE g AS (SELECT DISTINCT * FROM booking_batch),
n AS (
  SELECT seq, nullif(client_passport, '') AS client_passport, suite_number, nullif(arrival, '') AS atext,
    nullif(departure, '') AS dtext, nullif(payment_option, '') AS payment_option
  FROM g
),
p AS (
  SELECT n.*,
    CASE WHEN regexp_full_match(trim(atext), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(atext), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(atext), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(atext), '%d.%m.%Y') AS DATE) END AS arrival,
    CASE WHEN regexp_full_match(trim(dtext), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(dtext), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(dtext), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(dtext), '%d.%m.%Y') AS DATE) END AS departure,
    s.suite_number AS known_suite, y.price, c.passport_number AS known_client
  FROM n
  LEFT JOIN suite s ON s.suite_number = n.suite_number
  LEFT JOIN suite_type y ON y.id = s.suite_type_id
  LEFT JOIN (SELECT DISTINCT passport_number FROM client) c ON c.passport_number = n.client_passport
),
r AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN client_passport IS NULL OR suite_number IS NULL OR atext IS NULL OR dtext IS NULL OR payment_option IS NULL THEN 'not_null' END,
    CASE WHEN (atext IS NOT NULL AND arrival IS NULL) OR (dtext IS NOT NULL AND departure IS NULL) THEN 'date_format' END,
    CASE WHEN strlen(client_passport) > 16 THEN 'length' END,
    CASE WHEN payment_option NOT IN ('CASH', 'CARD') THEN 'domain' END,
    CASE WHEN NOT (arrival < departure) THEN 'date_order' END,
    CASE WHEN client_passport IS NOT NULL AND known_client IS NULL THEN 'unknown_client' END,
    CASE WHEN suite_number IS NOT NULL AND known_suite IS NULL THEN 'unknown_suite' END,
    CASE WHEN known_suite IS NOT NULL AND price IS NULL THEN 'unpriced' END
  ], lambda x: x IS NOT NULL)) AS pre
  FROM p
),
cand AS (
  SELECT r.*, EXISTS (SELECT 1 FROM reservation s WHERE s.suite_number = r.suite_number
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
),
ids AS (
  SELECT seq, (SELECT max(id) FROM reservation) + row_number() OVER (ORDER BY seq) AS id FROM o WHERE rules IS NULL
)
SELECT o.seq, o.rules IS NULL AS accepted, o.rules, ids.id, o.client_passport, o.suite_number, o.arrival, o.departure,
  o.payment_option, CASE WHEN o.rules IS NULL THEN CAST(o.price * (o.departure - o.arrival) AS DECIMAL(18,4)) END AS sum
FROM o LEFT JOIN ids ON ids.seq = o.seq
