SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'length:passport_number' AS rule FROM client WHERE octet_length(encode(passport_number)) > 16
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'length:first_name' AS rule FROM client WHERE octet_length(encode(first_name)) > 32
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'length:last_name' AS rule FROM client WHERE octet_length(encode(last_name)) > 32
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'length:permanent_residence' AS rule FROM client WHERE octet_length(encode(permanent_residence)) > 128
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'length:temporary_residence' AS rule FROM client WHERE octet_length(encode(temporary_residence)) > 128
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'length:phone_number' AS rule FROM client WHERE octet_length(encode(phone_number)) > 16
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'length:email' AS rule FROM client WHERE octet_length(encode(email)) > 64
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'length:passport_number' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE octet_length(encode(passport_number)) > 16
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'length:first_name' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE octet_length(encode(first_name)) > 32
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'length:last_name' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE octet_length(encode(last_name)) > 32
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'length:permanent_residence' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE octet_length(encode(permanent_residence)) > 128
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'length:temporary_residence' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE octet_length(encode(temporary_residence)) > 128
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'length:phone_number' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE octet_length(encode(phone_number)) > 16
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'length:email' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE octet_length(encode(email)) > 64
UNION
SELECT 'suite_type' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length:name' AS rule FROM suite_type WHERE octet_length(encode(name)) > 255
UNION
SELECT 'suite_type_spec' AS table_name, CAST(suite_type_id AS VARCHAR) AS row_key, 'length:suite_variant' AS rule FROM suite_type_spec WHERE octet_length(encode(suite_variant)) > 255
UNION
SELECT 'service' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length:service_name' AS rule FROM service WHERE octet_length(encode(service_name)) > 255
UNION
SELECT 'service_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'length:service_name' AS rule FROM (SELECT DISTINCT * FROM service_batch) WHERE octet_length(encode(service_name)) > 255
UNION
SELECT 'reservation' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length:client_passport' AS rule FROM reservation WHERE octet_length(encode(client_passport)) > 16
UNION
SELECT 'reservation' AS table_name, CAST(id AS VARCHAR) AS row_key, 'length:payment_option' AS rule FROM reservation WHERE octet_length(encode(payment_option)) > 4
UNION
SELECT 'booking_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'length:client_passport' AS rule FROM (SELECT DISTINCT * FROM booking_batch) WHERE octet_length(encode(client_passport)) > 16
UNION
SELECT 'booking_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'length:payment_option' AS rule FROM (SELECT DISTINCT * FROM booking_batch) WHERE octet_length(encode(payment_option)) > 4
