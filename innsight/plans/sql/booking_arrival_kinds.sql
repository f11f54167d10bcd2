WITH newest AS (
  SELECT max(TRY_STRPTIME(date_time, '%Y-%m-%d %H:%M:%S')) AS ts FROM bookings
),
seen AS (
  SELECT DISTINCT id FROM bookings
),
a AS (
  SELECT id, hotel_id, date_time, TRY_STRPTIME(date_time, '%Y-%m-%d %H:%M:%S') AS booked_at,
         id IN (SELECT id FROM seen) AS resend
  FROM booking_arrivals
)
SELECT id, hotel_id, date_time,
       CASE WHEN resend THEN 'resend' WHEN booked_at IS NULL THEN 'undated'
            WHEN booked_at < (SELECT ts FROM newest) THEN 'late' ELSE 'new' END AS kind,
       CASE WHEN NOT resend AND booked_at IS NOT NULL AND booked_at < (SELECT ts FROM newest)
            THEN CAST(CAST((SELECT ts FROM newest) AS DATE) - CAST(booked_at AS DATE) AS INTEGER) END AS lag_days
FROM a
