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
hotels AS (
  SELECT DISTINCT id, address, avgWeathers, city, country, hash, name, hotel_key FROM documents
),
stays AS (
  SELECT id, hotel_id, srch_ci, srch_co,
    CASE WHEN regexp_full_match(srch_ci, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN TRY_CAST(substr(srch_ci, 1, 10) AS DATE) END AS check_in,
    CASE WHEN regexp_full_match(srch_co, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN TRY_CAST(substr(srch_co, 1, 10) AS DATE) END AS check_out
  FROM bookings
),
matched AS (
  SELECT s.*, h.avgWeathers, list_filter(h.avgWeathers, lambda r: CASE WHEN regexp_full_match(r.date, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN TRY_CAST(substr(r.date, 1, 10) AS DATE) END BETWEEN s.check_in AND s.check_out - 1) AS inside
  FROM stays s JOIN hotels h ON s.hotel_id = h.hotel_key
)
SELECT id, hotel_id, srch_ci, srch_co,
       CASE WHEN inside IS NULL OR len(inside) = 0 OR list_bool_or(list_transform(inside, lambda r: r IS NULL OR r.tmp_c IS NULL)) THEN NULL
         ELSE list_reduce(list_transform(inside, lambda r: r.tmp_c), lambda a, b: a + b) / len(inside) END AS stay_weather_celsius,
       CASE WHEN avgWeathers IS NULL OR len(avgWeathers) = 0 OR list_bool_or(list_transform(avgWeathers, lambda r: r IS NULL OR r.tmp_c IS NULL)) THEN NULL
         ELSE list_reduce(list_transform(avgWeathers, lambda r: r.tmp_c), lambda a, b: a + b) / len(avgWeathers) END AS avg_weather_celsius
FROM matched
