WITH b AS (
  SELECT DISTINCT seq,
    CASE WHEN regexp_full_match(trim(arrival), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(arrival), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(arrival), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(arrival), '%d.%m.%Y') AS DATE) END AS arrival,
    CASE WHEN regexp_full_match(trim(departure), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(departure), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(departure), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(departure), '%d.%m.%Y') AS DATE) END AS departure
  FROM booking_batch
)
SELECT seq, arrival, departure FROM b
WHERE CAST(arrival AS TIMESTAMP) < TIMESTAMP '2024-06-15 12:00:00' OR CAST(departure AS TIMESTAMP) < TIMESTAMP '2024-06-15 12:00:00'
