SELECT 'guest_batch' AS feed, rule, CAST(count(DISTINCT o.seq) AS BIGINT) AS rejected_rows,
  CAST((SELECT count(DISTINCT seq) FROM guest_batch) AS BIGINT) AS feed_rows
FROM (
WITH g AS (SELECT DISTINCT * FROM guest_batch),
n AS (
  SELECT seq, nullif(passport_number, '') AS passport_number, nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name, nullif(birth_date, '') AS birth_text,
    nullif(permanent_residence, '') AS permanent_residence, nullif(temporary_residence, '') AS temporary_residence,
    nullif(phone_number, '') AS phone_number, nullif(email, '') AS email
  FROM g
),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(birth_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(birth_text), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(birth_text), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(birth_text), '%d.%m.%Y') AS DATE) END AS birth_date
  FROM n
),
r AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN passport_number IS NULL OR first_name IS NULL OR last_name IS NULL OR birth_text IS NULL
           OR permanent_residence IS NULL OR temporary_residence IS NULL OR phone_number IS NULL OR email IS NULL THEN 'not_null' END,
    CASE WHEN birth_text IS NOT NULL AND birth_date IS NULL THEN 'date_format' END,
    CASE WHEN strlen(passport_number) > 16 OR strlen(first_name) > 32 OR strlen(last_name) > 32
           OR strlen(permanent_residence) > 128 OR strlen(temporary_residence) > 128
           OR strlen(phone_number) > 16 OR strlen(email) > 64 THEN 'length' END,
    CASE WHEN NOT regexp_full_match(phone_number, '\+?[0-9]+') THEN 'phone_format' END,
    CASE WHEN NOT regexp_full_match(email, '[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+[.][A-Za-z0-9.-]+') THEN 'email_format' END
  ], lambda x: x IS NOT NULL)) AS pre
  FROM p
),
k AS (
  SELECT a.*, (len(a.pre) = 0 AND (
      a.passport_number IN (SELECT passport_number FROM client)
      OR EXISTS (SELECT 1 FROM r b WHERE len(b.pre) = 0 AND b.passport_number = a.passport_number AND b.seq < a.seq))) AS pk
  FROM r a
)
SELECT seq, NOT pk AND len(pre) = 0 AS accepted,
  CASE WHEN pk THEN 'primary_key' WHEN len(pre) > 0 THEN array_to_string(pre, ',') END AS rules,
  passport_number, first_name, last_name, birth_date, permanent_residence, temporary_residence, phone_number, email,
  TIMESTAMP '2024-06-15 12:00:00' AS registration_date
FROM k
) o, unnest(string_split(o.rules, ',')) AS u(rule)
WHERE o.rules IS NOT NULL
GROUP BY rule
UNION ALL
SELECT 'booking_batch' AS feed, rule, CAST(count(DISTINCT o.seq) AS BIGINT) AS rejected_rows,
  CAST((SELECT count(DISTINCT seq) FROM booking_batch) AS BIGINT) AS feed_rows
FROM (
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
) o, unnest(string_split(o.rules, ',')) AS u(rule)
WHERE o.rules IS NOT NULL
GROUP BY rule
UNION ALL
SELECT 'request_batch' AS feed, rule, CAST(count(DISTINCT o.seq) AS BIGINT) AS rejected_rows,
  CAST((SELECT count(DISTINCT seq) FROM request_batch) AS BIGINT) AS feed_rows
FROM (
WITH g AS (SELECT DISTINCT * FROM request_batch),
p AS (
  SELECT g.seq, nullif(g.service_request_date, '') AS dtext, g.service_id, g.reservation_id,
    CASE WHEN regexp_full_match(trim(nullif(g.service_request_date, '')), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(g.service_request_date), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(nullif(g.service_request_date, '')), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(g.service_request_date), '%d.%m.%Y') AS DATE) END AS service_request_date,
    s.id AS known_service, r.id AS rid, r.arrival, r.departure
  FROM g
  LEFT JOIN (SELECT DISTINCT id FROM service) s ON s.id = g.service_id
  LEFT JOIN reservation r ON r.id = g.reservation_id
),
o AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN dtext IS NULL OR service_id IS NULL OR reservation_id IS NULL THEN 'not_null' END,
    CASE WHEN dtext IS NOT NULL AND service_request_date IS NULL THEN 'date_format' END,
    CASE WHEN service_id IS NOT NULL AND known_service IS NULL THEN 'unknown_service' END,
    CASE WHEN reservation_id IS NOT NULL AND rid IS NULL THEN 'unknown_reservation' END,
    CASE WHEN rid IS NOT NULL AND service_request_date IS NOT NULL
           AND (service_request_date < arrival OR service_request_date > departure) THEN 'outside_stay' END
  ], lambda x: x IS NOT NULL)) AS r
  FROM p
),
ids AS (SELECT seq, (SELECT max(id) FROM service_request) + row_number() OVER (ORDER BY seq) AS id FROM o WHERE len(r) = 0)
SELECT o.seq, len(o.r) = 0 AS accepted, CASE WHEN len(o.r) > 0 THEN array_to_string(o.r, ',') END AS rules,
  ids.id, o.service_request_date, o.service_id, o.reservation_id
FROM o LEFT JOIN ids ON ids.seq = o.seq
) o, unnest(string_split(o.rules, ',')) AS u(rule)
WHERE o.rules IS NOT NULL
GROUP BY rule
UNION ALL
SELECT 'service_batch' AS feed, rule, CAST(count(DISTINCT o.seq) AS BIGINT) AS rejected_rows,
  CAST((SELECT count(DISTINCT seq) FROM service_batch) AS BIGINT) AS feed_rows
FROM (
WITH g AS (SELECT DISTINCT * FROM service_batch),
p AS (
  SELECT seq, nullif(service_name, '') AS service_name, service_price, nullif(service_status, '') AS stext,
    TRY_CAST(trim(nullif(service_status, '')) AS BIGINT) AS status
  FROM g
),
o AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN service_name IS NULL OR service_price IS NULL OR stext IS NULL THEN 'not_null' END,
    CASE WHEN strlen(service_name) > 255 THEN 'length' END,
    CASE WHEN stext IS NOT NULL AND status IS NULL THEN 'conversion' END,
    CASE WHEN status IS NOT NULL AND status NOT IN (0, 1) THEN 'domain' END
  ], lambda x: x IS NOT NULL)) AS r
  FROM p
),
ids AS (SELECT seq, (SELECT max(id) FROM service) + row_number() OVER (ORDER BY seq) AS id FROM o WHERE len(r) = 0)
SELECT o.seq, len(o.r) = 0 AS accepted, CASE WHEN len(o.r) > 0 THEN array_to_string(o.r, ',') END AS rules,
  ids.id, o.service_name, o.service_price, CAST(o.status AS SMALLINT) AS service_status
FROM o LEFT JOIN ids ON ids.seq = o.seq
) o, unnest(string_split(o.rules, ',')) AS u(rule)
WHERE o.rules IS NOT NULL
GROUP BY rule
