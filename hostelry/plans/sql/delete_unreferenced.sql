WITH k AS (SELECT DISTINCT id FROM service),
c AS (SELECT service_id, count(*) AS n FROM service_request GROUP BY service_id)
SELECT 'service' AS table_name, CAST(k.id AS VARCHAR) AS key_value,
  CASE WHEN coalesce(c.n, 0) > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
  CAST(coalesce(c.n, 0) AS BIGINT) AS children
FROM k LEFT JOIN c ON c.service_id = k.id
