SELECT r.id, r.client_passport, r.suite_number, r.arrival, r.departure, r.payment_option,
  coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS full_name, c.phone_number, c.email
FROM reservation r JOIN client c ON r.client_passport = c.passport_number
