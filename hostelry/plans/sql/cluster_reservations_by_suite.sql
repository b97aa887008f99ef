SELECT id, client_passport, suite_number, arrival, departure, payment_option, sum FROM reservation
