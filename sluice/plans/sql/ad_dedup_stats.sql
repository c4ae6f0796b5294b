WITH checked AS (
  SELECT line_no, line,
         CASE WHEN line IS NULL OR NOT json_valid(line) OR json_type(line) <> 'OBJECT' THEN 'malformed'
              WHEN len(list_filter(json_keys(line), lambda k: NOT list_contains(['country', 'uniqueId', 'urlAnonymized', 'make', 'model', 'year', 'mileage', 'price', 'doors', 'fuel', 'carType', 'transmission', 'color', 'region', 'city', 'date', 'titleChunk', 'contentChunk'], k))) > 0 THEN 'unknown_field'
              WHEN coalesce(json_type(line, '$.country') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.uniqueId') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.urlAnonymized') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.make') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.model') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.year') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.mileage') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.price') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.doors') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.fuel') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.carType') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.transmission') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.color') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.region') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.city') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.date') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.titleChunk') NOT IN ('VARCHAR', 'NULL'), false) OR coalesce(json_type(line, '$.contentChunk') NOT IN ('VARCHAR', 'NULL'), false) THEN 'type' END AS reject_reason
  FROM ad_lines
), parsed AS (
  SELECT line_no,
       CASE WHEN reject_reason IS NULL THEN line->>'$.country' END AS country,
       CASE WHEN reject_reason IS NULL THEN line->>'$.uniqueId' END AS uniqueId,
       CASE WHEN reject_reason IS NULL THEN line->>'$.urlAnonymized' END AS urlAnonymized,
       CASE WHEN reject_reason IS NULL THEN line->>'$.make' END AS make,
       CASE WHEN reject_reason IS NULL THEN line->>'$.model' END AS model,
       CASE WHEN reject_reason IS NULL THEN line->>'$.year' END AS year,
       CASE WHEN reject_reason IS NULL THEN line->>'$.mileage' END AS mileage,
       CASE WHEN reject_reason IS NULL THEN line->>'$.price' END AS price,
       CASE WHEN reject_reason IS NULL THEN line->>'$.doors' END AS doors,
       CASE WHEN reject_reason IS NULL THEN line->>'$.fuel' END AS fuel,
       CASE WHEN reject_reason IS NULL THEN line->>'$.carType' END AS carType,
       CASE WHEN reject_reason IS NULL THEN line->>'$.transmission' END AS transmission,
       CASE WHEN reject_reason IS NULL THEN line->>'$.color' END AS color,
       CASE WHEN reject_reason IS NULL THEN line->>'$.region' END AS region,
       CASE WHEN reject_reason IS NULL THEN line->>'$.city' END AS city,
       CASE WHEN reject_reason IS NULL THEN line->>'$.date' END AS date,
       CASE WHEN reject_reason IS NULL THEN line->>'$.titleChunk' END AS titleChunk,
       CASE WHEN reject_reason IS NULL THEN line->>'$.contentChunk' END AS contentChunk,
       reject_reason
  FROM checked
), marked AS (
  SELECT *, row_number() OVER car AS occurrence, min(line_no) OVER car AS first_line_no
  FROM parsed WHERE reject_reason IS NULL
  WINDOW car AS (PARTITION BY make, model, year, doors, fuel, transmission, color ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), nums AS (
  SELECT occurrence,
         CASE WHEN regexp_full_match(trim(mileage), '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(mileage) AS DOUBLE) END AS m,
         CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(trim(price) AS DOUBLE) END AS p
  FROM marked
)
SELECT count(*) AS ads, count(*) FILTER (WHERE occurrence = 1) AS survivors,
       count(*) FILTER (WHERE occurrence > 1) AS duplicates,
       (SELECT count(*) FROM parsed WHERE reject_reason IS NOT NULL) AS rejected,
       avg(m) FILTER (WHERE occurrence = 1) AS mean_mileage, avg(p) FILTER (WHERE occurrence = 1) AS mean_price
FROM nums
