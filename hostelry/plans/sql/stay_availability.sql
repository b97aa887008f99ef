WITH days AS (SELECT unnest(generate_series(DATE '2024-06-15', DATE '2025-06-14', INTERVAL 1 DAY))::DATE AS day),
     lengths AS (SELECT unnest(range(1, 15))::INTEGER AS nights),
     open AS (
         -- Nights until the next stay of the room begins, below one if one is under way.
         SELECT suite_type_id, day, coalesce(min(r.arrival) - day - 1, 14) AS longest
         FROM suite AS s CROSS JOIN days
         LEFT JOIN reservation AS r ON r.suite_number = s.suite_number AND r.arrival < r.departure AND r.departure >= day
         GROUP BY s.suite_number, suite_type_id, day
     ),
     free AS (SELECT suite_type_id, day, nights, count(*) AS rooms FROM open JOIN lengths ON nights <= longest GROUP BY ALL)
SELECT t.id, days.day, lengths.nights, coalesce(free.rooms, 0), (t.price * lengths.nights)::DECIMAL(18, 4)
FROM suite_type AS t CROSS JOIN days CROSS JOIN lengths
LEFT JOIN free ON free.suite_type_id = t.id AND free.day = days.day AND free.nights = lengths.nights
