SELECT 'suite_type' AS table_name, CAST(id AS VARCHAR) AS row_key, 'range:capacity' AS rule FROM suite_type WHERE capacity <= 0
UNION
SELECT 'suite_type', CAST(id AS VARCHAR), 'range:price' FROM suite_type WHERE price <= 0
UNION
SELECT 'suite_type_spec', CAST(suite_type_id AS VARCHAR), 'range:beds_count' FROM suite_type_spec WHERE beds_count <= 0
UNION
SELECT 'suite_type_spec', CAST(suite_type_id AS VARCHAR), 'range:rooms_count' FROM suite_type_spec WHERE rooms_count <= 0
UNION
SELECT 'suite', CAST(suite_number AS VARCHAR), 'range:suite_number' FROM suite WHERE suite_number NOT BETWEEN 1001 AND 9998
