SELECT 'client' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM client
UNION ALL SELECT 'suite_type', count(*) FROM suite_type
UNION ALL SELECT 'suite_type_spec', count(*) FROM suite_type_spec
UNION ALL SELECT 'suite', count(*) FROM suite
UNION ALL SELECT 'service', count(*) FROM service
UNION ALL SELECT 'reservation', count(*) FROM reservation
UNION ALL SELECT 'service_request', count(*) FROM service_request
