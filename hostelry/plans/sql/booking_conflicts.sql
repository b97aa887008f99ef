WITH b AS (
  SELECT DISTINCT seq, suite_number,
    CASE WHEN regexp_full_match(trim(arrival), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(arrival), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(arrival), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(arrival), '%d.%m.%Y') AS DATE) END AS arrival,
    CASE WHEN regexp_full_match(trim(departure), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(departure), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(departure), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(departure), '%d.%m.%Y') AS DATE) END AS departure
  FROM booking_batch
)
SELECT b.seq, b.suite_number, b.arrival, b.departure,
  CAST((SELECT count(*) FROM reservation r WHERE r.suite_number = b.suite_number
        AND ((r.arrival <= b.arrival AND b.arrival <= r.departure) OR (r.arrival <= b.departure AND b.departure <= r.departure))) AS BIGINT) AS conflict_count
FROM b WHERE b.suite_number IS NOT NULL AND b.arrival IS NOT NULL AND b.departure IS NOT NULL
