WITH newest AS (
  SELECT max(TRY_STRPTIME(date_time, '%Y-%m-%d %H:%M:%S')) AS ts FROM bookings
),
seen AS (
  SELECT DISTINCT id FROM bookings
),
a AS (
  SELECT id, hotel_id, date_time, srch_ci, srch_co, TRY_STRPTIME(date_time, '%Y-%m-%d %H:%M:%S') AS booked_at,
         id IN (SELECT id FROM seen) AS resend
  FROM booking_arrivals
  WHERE hotel_id IS NOT NULL
),
k AS (
  SELECT hotel_id,
         CASE WHEN resend THEN 'resend' WHEN booked_at IS NULL THEN 'undated'
              WHEN booked_at < (SELECT ts FROM newest) THEN 'late' ELSE 'new' END AS kind,
         CAST((CASE WHEN regexp_full_match(srch_co, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN CAST(coalesce(TRY_STRPTIME(srch_co, '%Y-%m-%d'), TRY_STRPTIME(srch_co, '%Y-%m-%d %H:%M:%S')) AS DATE) END) - (CASE WHEN regexp_full_match(srch_ci, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN CAST(coalesce(TRY_STRPTIME(srch_ci, '%Y-%m-%d'), TRY_STRPTIME(srch_ci, '%Y-%m-%d %H:%M:%S')) AS DATE) END) AS BIGINT) AS nights
  FROM a
)
SELECT hotel_id, kind, CAST(count(*) AS BIGINT) AS bookings, CAST(sum(nights) AS BIGINT) AS days_spent,
       CAST(count(*) FILTER (WHERE nights BETWEEN 2 AND 7) AS BIGINT) AS standard_stay,
       CAST(count(*) FILTER (WHERE nights BETWEEN 8 AND 14) AS BIGINT) AS standard_extended_stay,
       CAST(count(*) FILTER (WHERE nights = 1) AS BIGINT) AS short_stay,
       CAST(count(*) FILTER (WHERE nights BETWEEN 15 AND 28) AS BIGINT) AS long_stay,
       CAST(count(*) FILTER (WHERE nights IS NULL OR nights < 1 OR nights > 28) AS BIGINT) AS err_data
FROM k GROUP BY hotel_id, kind
