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
latest AS (
  SELECT * FROM documents WHERE hotel_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hotel_key ORDER BY ts DESC, p DESC, o DESC, topic DESC) = 1
),
readings AS (
  SELECT hotel_key, country, unnest(avgWeathers) AS r, generate_subscripts(avgWeathers, 1) AS place FROM latest
),
warmth AS (
  SELECT hotel_key, country, place, r.tmp_c AS tmp_c, CASE WHEN regexp_full_match(r.date, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN TRY_CAST(substr(r.date, 1, 10) AS DATE) END AS day FROM readings
),
hotel_nights AS (
  SELECT * FROM warmth WHERE day IS NOT NULL AND tmp_c IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hotel_key, day ORDER BY place DESC) = 1
),
dated AS (
  SELECT id, hotel_id, srch_children_cnt <> 0 AS children,
    CASE WHEN regexp_full_match(srch_ci, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN TRY_CAST(substr(srch_ci, 1, 10) AS DATE) END AS check_in,
    CASE WHEN regexp_full_match(srch_co, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN TRY_CAST(substr(srch_co, 1, 10) AS DATE) END AS check_out
  FROM bookings
),
nights AS (
  SELECT DISTINCT hotel_id, id, children, CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM dated WHERE check_out - check_in BETWEEN 1 AND 28 AND children IS NOT NULL
),
guests AS (
  SELECT hotel_id, night, count(*) FILTER (WHERE children) AS with_children, count(*) FILTER (WHERE NOT children) AS no_children
  FROM nights GROUP BY ALL
)
SELECT country, CAST(floor(tmp_c / 5) * 5 AS INTEGER) AS band, count(*) AS hotel_nights,
       CAST(coalesce(sum(with_children), 0) AS BIGINT) AS with_children, CAST(coalesce(sum(no_children), 0) AS BIGINT) AS no_children
FROM hotel_nights h LEFT JOIN guests g ON g.hotel_id = h.hotel_key AND g.night = h.day
GROUP BY ALL
