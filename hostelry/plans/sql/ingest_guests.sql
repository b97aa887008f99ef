WITH g AS (SELECT DISTINCT * FROM guest_batch),
n AS (
  SELECT seq, nullif(passport_number, '') AS passport_number, nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name, nullif(birth_date, '') AS birth_text,
    nullif(permanent_residence, '') AS permanent_residence, nullif(temporary_residence, '') AS temporary_residence,
    nullif(phone_number, '') AS phone_number, nullif(email, '') AS email
  FROM g
),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(birth_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(birth_text), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(birth_text), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(birth_text), '%d.%m.%Y') AS DATE) END AS birth_date
  FROM n
),
r AS (
  SELECT *, list_sort(list_filter([
    CASE WHEN passport_number IS NULL OR first_name IS NULL OR last_name IS NULL OR birth_text IS NULL
           OR permanent_residence IS NULL OR temporary_residence IS NULL OR phone_number IS NULL OR email IS NULL THEN 'not_null' END,
    CASE WHEN birth_text IS NOT NULL AND birth_date IS NULL THEN 'date_format' END,
    CASE WHEN strlen(passport_number) > 16 OR strlen(first_name) > 32 OR strlen(last_name) > 32
           OR strlen(permanent_residence) > 128 OR strlen(temporary_residence) > 128
           OR strlen(phone_number) > 16 OR strlen(email) > 64 THEN 'length' END,
    CASE WHEN NOT regexp_full_match(phone_number, '\+?[0-9]+') THEN 'phone_format' END,
    CASE WHEN NOT regexp_full_match(email, '[A-Za-z0-9_.+-]+@[A-Za-z0-9-]+[.][A-Za-z0-9.-]+') THEN 'email_format' END
  ], lambda x: x IS NOT NULL)) AS pre
  FROM p
),
k AS (
  SELECT a.*, (len(a.pre) = 0 AND (
      a.passport_number IN (SELECT passport_number FROM client)
      OR EXISTS (SELECT 1 FROM r b WHERE len(b.pre) = 0 AND b.passport_number = a.passport_number AND b.seq < a.seq))) AS pk
  FROM r a
)
SELECT seq, NOT pk AND len(pre) = 0 AS accepted,
  CASE WHEN pk THEN 'primary_key' WHEN len(pre) > 0 THEN array_to_string(pre, ',') END AS rules,
  passport_number, first_name, last_name, birth_date, permanent_residence, temporary_residence, phone_number, email,
  TIMESTAMP '2024-06-15 12:00:00' AS registration_date
FROM k
