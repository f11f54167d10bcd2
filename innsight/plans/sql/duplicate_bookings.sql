SELECT id, CAST(sum(copies) AS BIGINT) AS "rows", CAST(count(*) AS BIGINT) AS versions
FROM (SELECT id, date_time, site_name, posa_continent, user_location_country, user_location_region,
             user_location_city, orig_destination_distance, user_id, is_mobile, is_package, channel, srch_ci,
             srch_co, srch_adults_cnt, srch_children_cnt, srch_rm_cnt, srch_destination_id,
             srch_destination_type_id, hotel_id, count(*) AS copies
      FROM bookings GROUP BY ALL) v
GROUP BY id HAVING sum(copies) >= 2
