WITH has AS (SELECT DISTINCT reservation_id, service_id FROM service_request),
     single AS (SELECT service_id, count(*) AS n FROM has GROUP BY service_id),
     pairs AS (
         SELECT a.service_id AS service_a, b.service_id AS service_b, count(*) AS n
         FROM has a JOIN has b ON a.reservation_id = b.reservation_id AND a.service_id < b.service_id
         GROUP BY ALL
     )
SELECT service_a, service_b, p.n, a.n, b.n,
       p.n::DOUBLE * (SELECT count(DISTINCT reservation_id) FROM has) / (a.n::DOUBLE * b.n)
FROM pairs p JOIN single a ON a.service_id = service_a JOIN single b ON b.service_id = service_b
