SELECT CAST(y.id * 1000 + k.k AS INTEGER) AS suite_number, y.id AS suite_type_id, CAST(1 AS SMALLINT) AS suite_status
FROM (SELECT DISTINCT id FROM suite_type) y CROSS JOIN (SELECT unnest(range(1, 4)) AS k) k
