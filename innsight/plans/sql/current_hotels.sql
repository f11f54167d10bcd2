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
)
SELECT id, address, avgWeathers, city, country, hash, name, ts AS updated_at FROM documents
QUALIFY row_number() OVER (
  PARTITION BY CASE WHEN regexp_full_match(id, '[0-9]+') THEN regexp_replace(id, '^0+([0-9])', '\1') ELSE id END
  ORDER BY ts DESC, p DESC, o DESC, topic DESC) = 1
