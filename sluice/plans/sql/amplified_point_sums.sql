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
), accepted AS (SELECT offset_id, ts, key, value FROM points WHERE reject_reason IS NULL AND value IS NOT NULL), craw AS (
  SELECT offset_id, timezone('UTC', received_ts) AS received_ts, string_split(line, ' ') AS t,
         CASE WHEN line IS NULL THEN 0 ELSE len(string_split(line, ' ')) END AS n
  FROM gain_controls
), ctyped AS (
  SELECT offset_id, received_ts, n, t[1] AS key0,
         CASE WHEN n = 2 AND regexp_full_match(t[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(t[2] AS DOUBLE) END AS a0
  FROM craw
), controls_all AS (
  SELECT offset_id, received_ts,
         CASE WHEN n = 2 AND isfinite(a0) THEN key0 END AS key,
         CASE WHEN n = 2 AND isfinite(a0) THEN a0 END AS amplitude,
         CASE WHEN n <> 2 THEN 'fields' WHEN a0 IS NULL OR NOT isfinite(a0) THEN 'amplitude' END AS reject_reason
  FROM ctyped
), controls AS (SELECT offset_id, received_ts, key, amplitude FROM controls_all WHERE reject_reason IS NULL), merged AS (
  SELECT key, ts AS t, 1 AS side, offset_id, value, NULL::DOUBLE AS amp FROM accepted
  UNION ALL
  SELECT key, received_ts AS t, 0 AS side, offset_id, NULL::DOUBLE AS value, amplitude AS amp FROM controls
), amplified AS (
  SELECT offset_id, key, t AS ts, value,
         coalesce(last_value(amp IGNORE NULLS) OVER (PARTITION BY key ORDER BY t, side, offset_id
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS gain, side
  FROM merged
)
SELECT key, make_timestamp((epoch_us(ts) // 1000000) * 1000000) AS window_start, sum(value * gain) AS total,
       count(*) AS points, count(DISTINCT gain) AS gain_changes
FROM amplified WHERE side = 1 GROUP BY 1, 2
