WITH g AS (SELECT DISTINCT * FROM service_batch),
p AS (
  SELECT seq, nullif(service_name, '') AS service_name, service_price, nullif(service_status, '') AS stext,
    TRY_CAST(trim(nullif(service_status, '')) AS BIGINT) AS status
  FROM g
),
o AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN service_name IS NULL OR service_price IS NULL OR stext IS NULL THEN 'not_null' END,
    CASE WHEN strlen(service_name) > 255 THEN 'length' END,
    CASE WHEN stext IS NOT NULL AND status IS NULL THEN 'conversion' END,
    CASE WHEN status IS NOT NULL AND status NOT IN (0, 1) THEN 'domain' END
  ], lambda x: x IS NOT NULL)) AS r
  FROM p
),
ids AS (SELECT seq, (SELECT max(id) FROM service) + row_number() OVER (ORDER BY seq) AS id FROM o WHERE len(r) = 0)
SELECT o.seq, len(o.r) = 0 AS accepted, CASE WHEN len(o.r) > 0 THEN array_to_string(o.r, ',') END AS rules,
  ids.id, o.service_name, o.service_price, CAST(o.status AS SMALLINT) AS service_status
FROM o LEFT JOIN ids ON ids.seq = o.seq
