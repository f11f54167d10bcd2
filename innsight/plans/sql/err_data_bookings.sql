WITH b AS (SELECT *, CAST((CASE WHEN regexp_full_match(srch_co, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN CAST(coalesce(TRY_STRPTIME(srch_co, '%Y-%m-%d'), TRY_STRPTIME(srch_co, '%Y-%m-%d %H:%M:%S')) AS DATE) END) - (CASE WHEN regexp_full_match(srch_ci, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN CAST(coalesce(TRY_STRPTIME(srch_ci, '%Y-%m-%d'), TRY_STRPTIME(srch_ci, '%Y-%m-%d %H:%M:%S')) AS DATE) END) AS BIGINT) AS nights FROM bookings)
SELECT id, hotel_id, srch_ci, srch_co,
       CASE WHEN nights IS NULL THEN 'unreadable_date' WHEN nights <= 0 THEN 'non_positive' ELSE 'too_long' END AS problem
FROM b WHERE nights IS NULL OR nights <= 0 OR nights >= 29
