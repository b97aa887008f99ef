WITH b AS (
  SELECT DISTINCT seq, suite_number,
    CASE WHEN regexp_full_match(trim(arrival), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(arrival), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(arrival), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(arrival), '%d.%m.%Y') AS DATE) END AS arrival,
    CASE WHEN regexp_full_match(trim(departure), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(departure), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(departure), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(departure), '%d.%m.%Y') AS DATE) END AS departure
  FROM booking_batch
)
SELECT b.seq, b.suite_number, b.arrival, b.departure, CAST(b.departure - b.arrival AS INTEGER) AS nights, y.price,
  CAST(y.price * (b.departure - b.arrival) AS DECIMAL(18,4)) AS sum, y.price IS NOT NULL AS priced
FROM b LEFT JOIN suite s ON s.suite_number = b.suite_number LEFT JOIN suite_type y ON y.id = s.suite_type_id
