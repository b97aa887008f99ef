WITH c AS (
  SELECT * FROM client
  WHERE passport_number IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL
),
shared AS (
  SELECT first_name, last_name, birth_date, count(DISTINCT passport_number) AS passports
  FROM c GROUP BY first_name, last_name, birth_date HAVING count(DISTINCT passport_number) > 1
)
SELECT DISTINCT c.passport_number, c.first_name, c.last_name, c.birth_date, CAST(s.passports AS BIGINT) AS passports
FROM c JOIN shared s ON s.first_name = c.first_name AND s.last_name = c.last_name AND s.birth_date = c.birth_date
