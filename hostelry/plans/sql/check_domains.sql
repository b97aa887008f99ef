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
