SELECT first_name, last_name, passport_number, email, phone_number FROM client
