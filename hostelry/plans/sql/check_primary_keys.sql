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
