SELECT passport_number, first_name, last_name, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
  birth_date, permanent_residence, temporary_residence, phone_number, email, registration_date
FROM client
