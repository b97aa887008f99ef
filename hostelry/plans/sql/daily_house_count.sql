WITH span AS (SELECT min(arrival) AS lo, max(departure) AS hi FROM reservation),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT d.day,
  CAST((SELECT count(*) FROM reservation r WHERE r.arrival = d.day) AS BIGINT) AS arrivals,
  CAST((SELECT count(*) FROM reservation r WHERE r.departure = d.day) AS BIGINT) AS departures,
  CAST((SELECT count(*) FROM reservation r WHERE r.arrival <= d.day AND d.day < r.departure) AS BIGINT) AS in_house
FROM days d
