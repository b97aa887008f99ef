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
