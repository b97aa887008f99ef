SELECT 'suite_type' AS table_name, CAST(a.id AS VARCHAR) AS row_key, 'unique:name' AS rule FROM suite_type a WHERE (SELECT count(*) FROM suite_type b WHERE b.name = a.name) > 1
UNION
SELECT 'suite_type_spec', CAST(a.suite_type_id AS VARCHAR), 'unique:suite_variant,beds_count,rooms_count' FROM suite_type_spec a WHERE (SELECT count(*) FROM suite_type_spec b WHERE b.suite_variant = a.suite_variant AND b.beds_count = a.beds_count AND b.rooms_count = a.rooms_count) > 1
