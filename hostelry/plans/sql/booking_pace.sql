WITH b AS (
  SELECT DISTINCT seq, CAST(sent_at AS DATE) AS sent,
    CASE WHEN regexp_full_match(trim(arrival), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(arrival), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(arrival), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(arrival), '%d.%m.%Y') AS DATE) END AS arrival,
    CASE WHEN regexp_full_match(trim(departure), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(departure), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(departure), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}') THEN CAST(try_strptime(trim(departure), '%d.%m.%Y') AS DATE) END AS departure
  FROM booking_batch
),
r AS (
  SELECT date_trunc('month', arrival)::DATE AS month, arrival - sent AS lead_days, departure - arrival AS nights
  FROM b WHERE arrival < departure AND sent IS NOT NULL
),
leads AS (SELECT DISTINCT month, lead_days FROM r)
SELECT l.month, l.lead_days, count(*), sum(r.nights)::BIGINT,
       count(*) / (SELECT count(*) FROM r AS every WHERE every.month = l.month)
FROM leads AS l JOIN r ON r.month = l.month AND r.lead_days >= l.lead_days
GROUP BY l.month, l.lead_days
