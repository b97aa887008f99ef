SELECT 'suite_type_spec' AS table_name, CAST(suite_type_id AS VARCHAR) AS row_key, 'consistency:suite_variant' AS rule FROM suite_type_spec WHERE NOT ((suite_variant = 'ROOM' AND beds_count >= 1 AND rooms_count = 1) OR (suite_variant = 'APARTMENT' AND beds_count >= 1 AND rooms_count > 1))
UNION
SELECT 'reservation', CAST(id AS VARCHAR), 'consistency:arrival' FROM reservation WHERE NOT (arrival < departure)
UNION
SELECT 'booking_batch', CAST(seq AS VARCHAR), 'consistency:arrival' FROM booking_batch WHERE NOT (CASE WHEN regexp_full_match(trim(arrival), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(arrival), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(arrival), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(arrival), '%d.%m.%Y') AS DATE) END < CASE WHEN regexp_full_match(trim(departure), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(departure), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(departure), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(departure), '%d.%m.%Y') AS DATE) END)
