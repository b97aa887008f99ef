WITH k(suite_type_id) AS (VALUES (CAST(1 AS BIGINT)), (29), (30), (99)),
o AS (
  SELECT k.suite_type_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM suite_type y WHERE y.id = k.suite_type_id) THEN 'not_found'
         WHEN EXISTS (SELECT 1 FROM suite_type_spec p WHERE p.suite_type_id = k.suite_type_id) THEN 'blocked'
         ELSE 'deleted' END AS outcome
  FROM (SELECT DISTINCT suite_type_id FROM k) k
)
SELECT o.suite_type_id, o.outcome,
  CAST(CASE WHEN o.outcome = 'deleted' THEN (SELECT count(*) FROM suite s WHERE s.suite_type_id = o.suite_type_id) ELSE 0 END AS BIGINT) AS suites_nulled
FROM o
