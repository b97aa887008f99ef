SELECT r.id,
  coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') ||
  CASE WHEN CAST(r.arrival AS TIMESTAMP) < TIMESTAMP '2024-06-15 12:00:00'
       THEN 'already arrived in the past' ELSE ' will arrive in the future' END AS status
FROM reservation r JOIN client c ON r.client_passport = c.passport_number
