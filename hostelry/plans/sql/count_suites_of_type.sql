WITH patterns(pattern) AS (
  VALUES ('Garden Room A'), ('Garden%'), ('Résidence%'), ('garden%'), ('%Apartment C')
),
m AS (
  SELECT p.pattern, count(y.id) AS n, min(y.id) AS type_id
  FROM patterns p LEFT JOIN suite_type y ON y.name LIKE p.pattern
  GROUP BY p.pattern
),
total AS (SELECT count(*) AS all_rooms FROM suite),
per AS (SELECT suite_type_id, count(*) AS rooms FROM suite GROUP BY suite_type_id)
SELECT m.pattern,
  CASE WHEN m.n = 1 THEN CAST(coalesce(per.rooms, 0) AS BIGINT) END AS matching_rooms,
  CASE WHEN m.n = 1 THEN CAST(total.all_rooms AS BIGINT) END AS all_rooms,
  CASE WHEN m.n = 1 THEN 'ok' WHEN m.n = 0 THEN 'not_found' ELSE 'ambiguous' END AS outcome,
  CASE WHEN m.n = 1 THEN 'There are ' || coalesce(per.rooms, 0) || ' rooms type ' || m.pattern || ' of all ' || total.all_rooms || ' rooms.'
       WHEN m.n = 0 THEN 'No rooms type ' || m.pattern || ' in this hotel.' END AS message
FROM m CROSS JOIN total LEFT JOIN per ON per.suite_type_id = m.type_id
