WITH msg AS (
  SELECT decode(value) AS t FROM hotel_messages
),
doc AS (
  SELECT CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM msg
),
parsed AS (
  SELECT json_extract_string(j, '$.id') AS id,
         json_extract_string(j, '$.address') AS address,
         TRY(json_transform(json_extract(j, '$.avgWeathers'),
             '[{"date":"VARCHAR","tmp_c":"DOUBLE","tmp_f":"DOUBLE"}]')) AS avgWeathers,
         json_extract_string(j, '$.city') AS city,
         json_extract_string(j, '$.country') AS country,
         json_extract_string(j, '$.hash') AS hash,
         json_extract_string(j, '$.name') AS name
  FROM doc
),
hotels AS (
  SELECT DISTINCT id, address, avgWeathers, city, country, hash, name FROM parsed
)
SELECT id, CAST(count(*) AS BIGINT) AS versions FROM hotels WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
