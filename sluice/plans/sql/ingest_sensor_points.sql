WITH praw AS (
  SELECT offset_id, string_split(line, ',') AS f, CASE WHEN line IS NULL THEN 0 ELSE len(string_split(line, ',')) END AS n
  FROM sensor_points
), ptyped AS (
  SELECT offset_id, n, f[2] AS key0,
         CASE WHEN n = 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS ms,
         CASE WHEN n = 3 AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(f[3] AS DOUBLE) END AS v0
  FROM praw
), pparsed AS (
  SELECT offset_id, n, ms, key0, CASE WHEN isfinite(v0) THEN v0 END AS v,
         CASE WHEN n <> 3 THEN 'fields' WHEN ms IS NULL OR abs(ms) > 9223372036854775 THEN 'ts'
              WHEN v0 IS NULL OR NOT isfinite(v0) THEN 'value' END AS reject_reason
  FROM ptyped
), points AS (
  SELECT offset_id,
         CASE WHEN reject_reason IS NULL THEN make_timestamp(ms * 1000) END AS ts,
         CASE WHEN reject_reason IS NULL THEN key0 END AS key,
         CASE WHEN reject_reason IS NULL THEN v END AS value, reject_reason
  FROM pparsed
), accepted AS (SELECT offset_id, ts, key, value FROM points WHERE reject_reason IS NULL AND value IS NOT NULL)
SELECT * FROM points
