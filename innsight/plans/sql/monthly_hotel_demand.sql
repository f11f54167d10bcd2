WITH dated AS (
  SELECT id, hotel_id,
    CASE WHEN regexp_full_match(srch_ci, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN TRY_CAST(substr(srch_ci, 1, 10) AS DATE) END AS check_in,
    CASE WHEN regexp_full_match(srch_co, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN TRY_CAST(substr(srch_co, 1, 10) AS DATE) END AS check_out
  FROM bookings b WHERE hotel_id IS NOT NULL
),
stays AS (
  SELECT * FROM dated WHERE check_out - check_in BETWEEN 1 AND 28
),
nights AS (
  SELECT hotel_id, CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night FROM stays
),
demand AS (
  SELECT hotel_id, CAST(date_trunc('month', night) AS DATE) AS month, CAST(count(*) AS BIGINT) AS nights FROM nights GROUP BY ALL
),
msg AS (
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
  SELECT hotel_key, unnest(avgWeathers) AS r FROM latest
),
climate AS (
  SELECT hotel_key, CAST(date_trunc('month', day) AS DATE) AS month,
         CASE WHEN count(*) = count(tmp_c) THEN avg(tmp_c) END AS avg_weather_celsius
  FROM (SELECT hotel_key, r.tmp_c AS tmp_c, CASE WHEN regexp_full_match(r.date, '([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?')
         THEN TRY_CAST(substr(r.date, 1, 10) AS DATE) END AS day FROM readings) d
  WHERE day IS NOT NULL GROUP BY ALL
)
SELECT d.hotel_id, d.month, d.nights, rank() OVER (PARTITION BY d.month ORDER BY d.nights DESC) AS month_rank, c.avg_weather_celsius
FROM demand d LEFT JOIN climate c ON c.hotel_key = d.hotel_id AND c.month = d.month
