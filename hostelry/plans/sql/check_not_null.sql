SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'not_null:passport_number' AS rule FROM client WHERE passport_number IS NULL OR passport_number = ''
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'not_null:first_name' AS rule FROM client WHERE first_name IS NULL OR first_name = ''
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'not_null:last_name' AS rule FROM client WHERE last_name IS NULL OR last_name = ''
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'not_null:birth_date' AS rule FROM client WHERE birth_date IS NULL
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'not_null:permanent_residence' AS rule FROM client WHERE permanent_residence IS NULL OR permanent_residence = ''
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'not_null:temporary_residence' AS rule FROM client WHERE temporary_residence IS NULL OR temporary_residence = ''
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'not_null:phone_number' AS rule FROM client WHERE phone_number IS NULL OR phone_number = ''
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'not_null:email' AS rule FROM client WHERE email IS NULL OR email = ''
UNION
SELECT 'suite_type' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:id' AS rule FROM suite_type WHERE id IS NULL
UNION
SELECT 'suite_type' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:name' AS rule FROM suite_type WHERE name IS NULL OR name = ''
UNION
SELECT 'suite_type' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:capacity' AS rule FROM suite_type WHERE capacity IS NULL
UNION
SELECT 'suite_type' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:price' AS rule FROM suite_type WHERE price IS NULL
UNION
SELECT 'suite_type_spec' AS table_name, CAST(suite_type_id AS VARCHAR) AS row_key, 'not_null:suite_type_id' AS rule FROM suite_type_spec WHERE suite_type_id IS NULL
UNION
SELECT 'suite_type_spec' AS table_name, CAST(suite_type_id AS VARCHAR) AS row_key, 'not_null:suite_variant' AS rule FROM suite_type_spec WHERE suite_variant IS NULL OR suite_variant = ''
UNION
SELECT 'suite_type_spec' AS table_name, CAST(suite_type_id AS VARCHAR) AS row_key, 'not_null:beds_count' AS rule FROM suite_type_spec WHERE beds_count IS NULL
UNION
SELECT 'suite_type_spec' AS table_name, CAST(suite_type_id AS VARCHAR) AS row_key, 'not_null:rooms_count' AS rule FROM suite_type_spec WHERE rooms_count IS NULL
UNION
SELECT 'suite' AS table_name, CAST(suite_number AS VARCHAR) AS row_key, 'not_null:suite_number' AS rule FROM suite WHERE suite_number IS NULL
UNION
SELECT 'service' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:id' AS rule FROM service WHERE id IS NULL
UNION
SELECT 'service' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:service_name' AS rule FROM service WHERE service_name IS NULL OR service_name = ''
UNION
SELECT 'service' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:service_price' AS rule FROM service WHERE service_price IS NULL
UNION
SELECT 'service' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:service_status' AS rule FROM service WHERE service_status IS NULL
UNION
SELECT 'reservation' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:id' AS rule FROM reservation WHERE id IS NULL
UNION
SELECT 'reservation' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:client_passport' AS rule FROM reservation WHERE client_passport IS NULL OR client_passport = ''
UNION
SELECT 'reservation' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:suite_number' AS rule FROM reservation WHERE suite_number IS NULL
UNION
SELECT 'reservation' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:arrival' AS rule FROM reservation WHERE arrival IS NULL
UNION
SELECT 'reservation' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:departure' AS rule FROM reservation WHERE departure IS NULL
UNION
SELECT 'reservation' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:payment_option' AS rule FROM reservation WHERE payment_option IS NULL OR payment_option = ''
UNION
SELECT 'reservation' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:sum' AS rule FROM reservation WHERE sum IS NULL
UNION
SELECT 'service_request' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:id' AS rule FROM service_request WHERE id IS NULL
UNION
SELECT 'service_request' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:service_request_date' AS rule FROM service_request WHERE service_request_date IS NULL
UNION
SELECT 'service_request' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:service_id' AS rule FROM service_request WHERE service_id IS NULL
UNION
SELECT 'service_request' AS table_name, CAST(id AS VARCHAR) AS row_key, 'not_null:reservation_id' AS rule FROM service_request WHERE reservation_id IS NULL
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:passport_number' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE passport_number IS NULL OR passport_number = ''
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:first_name' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE first_name IS NULL OR first_name = ''
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:last_name' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE last_name IS NULL OR last_name = ''
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:birth_date' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE birth_date IS NULL OR birth_date = ''
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:permanent_residence' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE permanent_residence IS NULL OR permanent_residence = ''
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:temporary_residence' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE temporary_residence IS NULL OR temporary_residence = ''
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:phone_number' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE phone_number IS NULL OR phone_number = ''
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:email' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE email IS NULL OR email = ''
UNION
SELECT 'booking_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:client_passport' AS rule FROM (SELECT DISTINCT * FROM booking_batch) WHERE client_passport IS NULL OR client_passport = ''
UNION
SELECT 'booking_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:suite_number' AS rule FROM (SELECT DISTINCT * FROM booking_batch) WHERE suite_number IS NULL
UNION
SELECT 'booking_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:arrival' AS rule FROM (SELECT DISTINCT * FROM booking_batch) WHERE arrival IS NULL OR arrival = ''
UNION
SELECT 'booking_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:departure' AS rule FROM (SELECT DISTINCT * FROM booking_batch) WHERE departure IS NULL OR departure = ''
UNION
SELECT 'booking_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:payment_option' AS rule FROM (SELECT DISTINCT * FROM booking_batch) WHERE payment_option IS NULL OR payment_option = ''
UNION
SELECT 'request_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:service_request_date' AS rule FROM (SELECT DISTINCT * FROM request_batch) WHERE service_request_date IS NULL OR service_request_date = ''
UNION
SELECT 'request_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:service_id' AS rule FROM (SELECT DISTINCT * FROM request_batch) WHERE service_id IS NULL
UNION
SELECT 'request_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:reservation_id' AS rule FROM (SELECT DISTINCT * FROM request_batch) WHERE reservation_id IS NULL
UNION
SELECT 'service_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:service_name' AS rule FROM (SELECT DISTINCT * FROM service_batch) WHERE service_name IS NULL OR service_name = ''
UNION
SELECT 'service_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:service_price' AS rule FROM (SELECT DISTINCT * FROM service_batch) WHERE service_price IS NULL
UNION
SELECT 'service_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'not_null:service_status' AS rule FROM (SELECT DISTINCT * FROM service_batch) WHERE service_status IS NULL OR service_status = ''
