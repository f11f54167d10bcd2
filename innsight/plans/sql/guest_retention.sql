WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', CASE WHEN regexp_full_match(date_time, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN TRY_CAST(substr(date_time, 1, 10) AS DATE) END) AS DATE) AS month
  FROM bookings WHERE user_id IS NOT NULL
),
firsts AS (SELECT user_id, min(month) AS first_month FROM active WHERE month IS NOT NULL GROUP BY user_id),
sizes AS (SELECT first_month, count(*) AS everyone FROM firsts GROUP BY first_month)
SELECT first_month, CAST(date_diff('month', first_month, month) AS INTEGER) AS months_later, count(*) AS guests,
       count(*) / any_value(everyone) AS share
FROM active JOIN firsts USING (user_id) JOIN sizes USING (first_month)
WHERE month IS NOT NULL GROUP BY first_month, months_later
