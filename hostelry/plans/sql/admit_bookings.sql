WITH RECURSIVE b AS (
  SELECT DISTINCT seq, suite_number,
    CASE WHEN regexp_full_match(trim(arrival), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(arrival), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(arrival), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(arrival), '%d.%m.%Y') AS DATE) END AS arrival,
    CASE WHEN regexp_full_match(trim(departure), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(departure), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(departure), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(departure), '%d.%m.%Y') AS DATE) END AS departure
  FROM booking_batch
),
c AS (
  SELECT b.*, EXISTS (SELECT 1 FROM reservation r WHERE r.suite_number = b.suite_number
      AND ((r.arrival <= b.arrival AND b.arrival <= r.departure) OR (r.arrival <= b.departure AND b.departure <= r.departure))) AS stored_clash
  FROM b WHERE suite_number IS NOT NULL AND arrival IS NOT NULL AND departure IS NOT NULL AND arrival < departure
),
free AS (SELECT *, row_number() OVER (PARTITION BY suite_number ORDER BY seq) AS rn FROM c WHERE NOT stored_clash),
walk AS (
  SELECT suite_number, rn, seq, true AS ok, [{'a': arrival, 'd': departure}] AS taken FROM free WHERE rn = 1
  UNION ALL
  SELECT f.suite_number, f.rn, f.seq, v.ok,
    CASE WHEN v.ok THEN list_append(w.taken, {'a': f.arrival, 'd': f.departure}) ELSE w.taken END
  FROM walk w JOIN free f ON f.suite_number = w.suite_number AND f.rn = w.rn + 1,
  LATERAL (SELECT len(list_filter(w.taken, lambda x: (x.a <= f.arrival AND f.arrival <= x.d) OR (x.a <= f.departure AND f.departure <= x.d))) = 0 AS ok) v
)
SELECT c.seq, c.suite_number, c.arrival, c.departure, coalesce(w.ok, false) AS accepted
FROM c LEFT JOIN walk w ON w.seq = c.seq
