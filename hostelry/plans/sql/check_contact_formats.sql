SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'format:phone_number' AS rule FROM client WHERE NOT regexp_full_match(nullif(phone_number, ''), '\+?[0-9]+')
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'format:email' AS rule FROM client WHERE NOT regexp_full_match(nullif(email, ''), '[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+[.][A-Za-z0-9.-]+')
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'format:phone_number' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE NOT regexp_full_match(nullif(phone_number, ''), '\+?[0-9]+')
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'format:email' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE NOT regexp_full_match(nullif(email, ''), '[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+[.][A-Za-z0-9.-]+')
