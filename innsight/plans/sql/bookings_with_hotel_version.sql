WITH msg AS (
  SELECT decode(value) AS t, timestamp AS ts, partition AS p, "offset" AS o, topic FROM hotel_messages
),
doc AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM msg
),
parsed AS (
  SELECT json_extract_string(j, '$.id') AS id,
         json_extract_string(j, '$.address') AS address,
         TRY(json_transform(json_extract(j, '$.avgWeathers'),
             '[{"date":"VARCHAR","tmp_c":"DOUBLE","tmp_f":"DOUBLE"}]')) AS avgWeathers,
         json_extract_string(j, '$.city') AS city,
         json_extract_string(j, '$.country') AS country,
         json_extract_string(j, '$.hash') AS hash,
         json_extract_string(j, '$.name') AS name, ts, p, o, topic
  FROM doc
),
documents AS (
  SELECT *, CASE WHEN regexp_full_match(id, '[0-9]+') THEN TRY_CAST(id AS BIGINT) END AS hotel_key FROM parsed WHERE id IS NOT NULL
),
versions AS (
  SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, CASE WHEN avgWeathers IS NULL OR len(avgWeathers) = 0 OR list_bool_or(list_transform(avgWeathers, lambda r: r IS NULL OR r.tmp_c IS NULL)) THEN NULL
         ELSE list_reduce(list_transform(avgWeathers, lambda r: r.tmp_c), lambda a, b: a + b) / len(avgWeathers) END AS avg_weather_celsius,
         row_number() OVER (PARTITION BY hotel_key ORDER BY ts, p, o, topic) AS place
  FROM documents WHERE hotel_key IS NOT NULL
),
stays AS (
  SELECT row_number() OVER () AS row, id, hotel_id, srch_ci, srch_co,
    CASE WHEN regexp_full_match(srch_ci, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN TRY_CAST(substr(srch_ci, 1, 10) AS DATE) END AS check_in
  FROM (SELECT * FROM bookings UNION ALL SELECT * FROM booking_arrivals) b
),
picked AS (
  SELECT s.row, coalesce(max(v.place) FILTER (WHERE v.day <= s.check_in), 1) AS place
  FROM stays s JOIN versions v ON v.hotel_key = s.hotel_id GROUP BY s.row
)
SELECT s.id, s.hotel_id, s.srch_ci, s.srch_co, v.name, v.country, v.city, v.address, v.avg_weather_celsius, v.ts AS valid_from
FROM stays s LEFT JOIN picked ON picked.row = s.row LEFT JOIN versions v ON v.hotel_key = s.hotel_id AND v.place = picked.place
