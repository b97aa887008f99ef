SELECT * FROM (
SELECT * FROM (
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
) check_not_null
UNION
SELECT * FROM (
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
) check_lengths
UNION
SELECT * FROM (
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'format:phone_number' AS rule FROM client WHERE NOT regexp_full_match(nullif(phone_number, ''), '\+?[0-9]+')
UNION
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'format:email' AS rule FROM client WHERE NOT regexp_full_match(nullif(email, ''), '[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+[.][A-Za-z0-9.-]+')
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'format:phone_number' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE NOT regexp_full_match(nullif(phone_number, ''), '\+?[0-9]+')
UNION
SELECT 'guest_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'format:email' AS rule FROM (SELECT DISTINCT * FROM guest_batch) WHERE NOT regexp_full_match(nullif(email, ''), '[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+[.][A-Za-z0-9.-]+')
) check_contact_formats
UNION
SELECT * FROM (
SELECT 'suite_type_spec' AS table_name, CAST(suite_type_id AS VARCHAR) AS row_key, 'domain:suite_variant' AS rule FROM suite_type_spec WHERE suite_variant NOT IN ('ROOM', 'APARTMENT')
UNION
SELECT 'suite', CAST(suite_number AS VARCHAR), 'domain:suite_status' FROM suite WHERE suite_status NOT IN (0, 1)
UNION
SELECT 'service', CAST(id AS VARCHAR), 'domain:service_status' FROM service WHERE service_status NOT IN (0, 1)
UNION
SELECT 'reservation', CAST(id AS VARCHAR), 'domain:payment_option' FROM reservation WHERE payment_option NOT IN ('CASH', 'CARD')
UNION
SELECT 'booking_batch', CAST(seq AS VARCHAR), 'domain:payment_option' FROM booking_batch WHERE payment_option NOT IN ('CASH', 'CARD')
UNION
SELECT 'service_batch', CAST(seq AS VARCHAR), 'domain:service_status' FROM service_batch WHERE service_status IS NOT NULL AND coalesce(TRY_CAST(trim(service_status) AS BIGINT) NOT IN (0, 1), true)
) check_domains
UNION
SELECT * FROM (
SELECT 'suite_type' AS table_name, CAST(id AS VARCHAR) AS row_key, 'range:capacity' AS rule FROM suite_type WHERE capacity <= 0
UNION
SELECT 'suite_type', CAST(id AS VARCHAR), 'range:price' FROM suite_type WHERE price <= 0
UNION
SELECT 'suite_type_spec', CAST(suite_type_id AS VARCHAR), 'range:beds_count' FROM suite_type_spec WHERE beds_count <= 0
UNION
SELECT 'suite_type_spec', CAST(suite_type_id AS VARCHAR), 'range:rooms_count' FROM suite_type_spec WHERE rooms_count <= 0
UNION
SELECT 'suite', CAST(suite_number AS VARCHAR), 'range:suite_number' FROM suite WHERE suite_number NOT BETWEEN 1001 AND 9998
) check_ranges
UNION
SELECT * FROM (
SELECT 'suite_type_spec' AS table_name, CAST(suite_type_id AS VARCHAR) AS row_key, 'consistency:suite_variant' AS rule FROM suite_type_spec WHERE NOT ((suite_variant = 'ROOM' AND beds_count >= 1 AND rooms_count = 1) OR (suite_variant = 'APARTMENT' AND beds_count >= 1 AND rooms_count > 1))
UNION
SELECT 'reservation', CAST(id AS VARCHAR), 'consistency:arrival' FROM reservation WHERE NOT (arrival < departure)
UNION
SELECT 'booking_batch', CAST(seq AS VARCHAR), 'consistency:arrival' FROM booking_batch WHERE NOT (CASE WHEN regexp_full_match(trim(arrival), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(arrival), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(arrival), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(arrival), '%d.%m.%Y') AS DATE) END < CASE WHEN regexp_full_match(trim(departure), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(departure), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(departure), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(departure), '%d.%m.%Y') AS DATE) END)
) check_row_consistency
UNION
SELECT * FROM (
SELECT 'client' AS table_name, CAST(passport_number AS VARCHAR) AS row_key, 'primary_key:passport_number' AS rule FROM client WHERE passport_number IS NOT NULL GROUP BY passport_number HAVING count(*) > 1
UNION
SELECT 'suite_type' AS table_name, CAST(id AS VARCHAR) AS row_key, 'primary_key:id' AS rule FROM suite_type WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION
SELECT 'suite_type_spec' AS table_name, CAST(suite_type_id AS VARCHAR) AS row_key, 'primary_key:suite_type_id' AS rule FROM suite_type_spec WHERE suite_type_id IS NOT NULL GROUP BY suite_type_id HAVING count(*) > 1
UNION
SELECT 'suite' AS table_name, CAST(suite_number AS VARCHAR) AS row_key, 'primary_key:suite_number' AS rule FROM suite WHERE suite_number IS NOT NULL GROUP BY suite_number HAVING count(*) > 1
UNION
SELECT 'service' AS table_name, CAST(id AS VARCHAR) AS row_key, 'primary_key:id' AS rule FROM service WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION
SELECT 'reservation' AS table_name, CAST(id AS VARCHAR) AS row_key, 'primary_key:id' AS rule FROM reservation WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION
SELECT 'service_request' AS table_name, CAST(id AS VARCHAR) AS row_key, 'primary_key:id' AS rule FROM service_request WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION
SELECT 'guest_batch', CAST(g.seq AS VARCHAR), 'primary_key:passport_number' FROM (SELECT DISTINCT * FROM guest_batch) g WHERE g.passport_number IN (SELECT passport_number FROM client) OR EXISTS (SELECT 1 FROM guest_batch h WHERE h.passport_number = g.passport_number AND h.seq < g.seq)
) check_primary_keys
UNION
SELECT * FROM (
SELECT 'suite_type' AS table_name, CAST(a.id AS VARCHAR) AS row_key, 'unique:name' AS rule FROM suite_type a WHERE (SELECT count(*) FROM suite_type b WHERE b.name = a.name) > 1
UNION
SELECT 'suite_type_spec', CAST(a.suite_type_id AS VARCHAR), 'unique:suite_variant,beds_count,rooms_count' FROM suite_type_spec a WHERE (SELECT count(*) FROM suite_type_spec b WHERE b.suite_variant = a.suite_variant AND b.beds_count = a.beds_count AND b.rooms_count = a.rooms_count) > 1
) check_unique_keys
UNION
SELECT * FROM (
SELECT 'suite_type_spec' AS table_name, CAST(suite_type_id AS VARCHAR) AS row_key, 'foreign_key:suite_type_id' AS rule FROM suite_type_spec c WHERE suite_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suite_type p WHERE p.id = c.suite_type_id)
UNION
SELECT 'suite' AS table_name, CAST(suite_number AS VARCHAR) AS row_key, 'foreign_key:suite_type_id' AS rule FROM suite c WHERE suite_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suite_type p WHERE p.id = c.suite_type_id)
UNION
SELECT 'reservation' AS table_name, CAST(id AS VARCHAR) AS row_key, 'foreign_key:client_passport' AS rule FROM reservation c WHERE client_passport IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.passport_number = c.client_passport)
UNION
SELECT 'reservation' AS table_name, CAST(id AS VARCHAR) AS row_key, 'foreign_key:suite_number' AS rule FROM reservation c WHERE suite_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suite p WHERE p.suite_number = c.suite_number)
UNION
SELECT 'service_request' AS table_name, CAST(id AS VARCHAR) AS row_key, 'foreign_key:service_id' AS rule FROM service_request c WHERE service_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM service p WHERE p.id = c.service_id)
UNION
SELECT 'service_request' AS table_name, CAST(id AS VARCHAR) AS row_key, 'foreign_key:reservation_id' AS rule FROM service_request c WHERE reservation_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reservation p WHERE p.id = c.reservation_id)
UNION
SELECT 'booking_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'foreign_key:client_passport' AS rule FROM booking_batch c WHERE client_passport IS NOT NULL AND NOT EXISTS (SELECT 1 FROM client p WHERE p.passport_number = c.client_passport)
UNION
SELECT 'booking_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'foreign_key:suite_number' AS rule FROM booking_batch c WHERE suite_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suite p WHERE p.suite_number = c.suite_number)
UNION
SELECT 'request_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'foreign_key:service_id' AS rule FROM request_batch c WHERE service_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM service p WHERE p.id = c.service_id)
UNION
SELECT 'request_batch' AS table_name, CAST(seq AS VARCHAR) AS row_key, 'foreign_key:reservation_id' AS rule FROM request_batch c WHERE reservation_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reservation p WHERE p.id = c.reservation_id)
) check_foreign_keys
) checks WHERE table_name IN ('client', 'suite_type', 'suite_type_spec', 'suite', 'service', 'reservation', 'service_request')
UNION
SELECT 'service_request', CAST(q.id AS VARCHAR), 'outside_stay' FROM service_request q JOIN reservation r ON r.id = q.reservation_id
WHERE q.service_request_date < r.arrival OR q.service_request_date > r.departure
