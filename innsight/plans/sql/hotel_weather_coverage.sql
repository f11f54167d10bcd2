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
SELECT id AS hotel_id,
       CAST(coalesce(len(avgWeathers), 0) AS INTEGER) AS readings,
       CAST(coalesce(len(list_filter(avgWeathers, lambda r: r IS NULL OR r.tmp_c IS NULL OR r.tmp_f IS NULL)), 0) AS INTEGER) AS null_readings,
       CAST(coalesce(len(list_filter(list_distinct(list_transform(avgWeathers, lambda r: r.date)), lambda d: d IS NOT NULL)), 0) AS INTEGER) AS distinct_days,
       list_min(list_transform(avgWeathers, lambda r: r.date)) AS first_date,
       list_max(list_transform(avgWeathers, lambda r: r.date)) AS last_date,
       CAST(TRY_CAST(list_max(list_transform(avgWeathers, lambda r: r.date)) AS DATE)
            - TRY_CAST(list_min(list_transform(avgWeathers, lambda r: r.date)) AS DATE) + 1 AS INTEGER) AS span_days
FROM hotels
