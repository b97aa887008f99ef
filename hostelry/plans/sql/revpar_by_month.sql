WITH nights AS (
         SELECT unnest(generate_series(arrival, departure - 1, INTERVAL 1 DAY))::DATE AS night,
                sum::DOUBLE / (departure - arrival) AS amount
         FROM reservation WHERE arrival < departure
     ),
     months AS (
         SELECT unnest(generate_series(date_trunc('month', min(night)), date_trunc('month', max(night)), INTERVAL 1 MONTH))::DATE AS month
         FROM nights
     ),
     sold AS (SELECT date_trunc('month', night)::DATE AS month, count(*) AS n, sum(amount) AS revenue FROM nights GROUP BY ALL),
     whole AS (
         SELECT month, (SELECT count(*) FROM suite) * day(last_day(month)) AS available,
                coalesce(n, 0) AS n, coalesce(revenue, 0)::DOUBLE AS revenue
         FROM months LEFT JOIN sold USING (month)
     )
SELECT month, available, n, revenue, CASE WHEN n > 0 THEN revenue / n END, revenue / available FROM whole
