WITH msg AS (
  SELECT "partition", "offset", value, decode(value) AS t FROM hotel_messages
),
checked AS (
  SELECT "partition", "offset", value,
         CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j
  FROM msg
)
SELECT "partition", "offset",
       CASE WHEN value IS NULL THEN 'empty' WHEN j IS NULL THEN 'malformed' ELSE 'no_id' END AS problem
FROM checked
WHERE value IS NULL OR j IS NULL OR json_extract_string(j, '$.id') IS NULL
