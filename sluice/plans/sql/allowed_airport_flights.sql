WITH raw AS (
  SELECT line_no, timezone('UTC', received_ts) AS received_ts, line,
         string_split(regexp_replace(replace(line, '"', ''), ',+$', ''), ',') AS f
  FROM flight_lines
), counted AS (
  SELECT *, CASE WHEN line IS NULL THEN 0 ELSE len(f) END AS n FROM raw
), texts AS (
  SELECT *, CASE WHEN n = 11 THEN f[8] END AS dep_t, CASE WHEN n = 11 THEN f[9] END AS taxi_t,
         CASE WHEN n = 11 THEN f[10] WHEN n = 9 THEN f[8] END AS arr_t,
         CASE WHEN n = 11 THEN f[11] WHEN n = 9 THEN f[9] END AS dist_t
  FROM counted
), nums AS (
  SELECT *,
         CASE WHEN dep_t = '' THEN 0.0 WHEN regexp_full_match(dep_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(dep_t AS DOUBLE) END AS dep,
         CASE WHEN taxi_t = '' THEN 0.0 WHEN regexp_full_match(taxi_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(taxi_t AS DOUBLE) END AS taxi,
         CASE WHEN arr_t = '' THEN NULL WHEN regexp_full_match(arr_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(arr_t AS DOUBLE) END AS arr,
         CASE WHEN regexp_full_match(dist_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(dist_t AS DOUBLE) END AS dist
  FROM texts
), reasoned AS (
  SELECT *, CASE WHEN n NOT IN (9, 11) THEN 'fields'
                 WHEN (n = 11 AND (dep IS NULL OR taxi IS NULL)) OR (arr_t <> '' AND arr IS NULL) OR dist IS NULL THEN 'number'
            END AS reject_reason
  FROM nums
), flights AS (
  SELECT line_no, received_ts,
         CASE WHEN reject_reason IS NULL THEN n END::INTEGER AS layout,
         CASE WHEN reject_reason IS NULL THEN f[1] END AS month,
         CASE WHEN reject_reason IS NULL THEN f[2] END AS day_of_week,
         CASE WHEN reject_reason IS NULL THEN f[3] END AS carrier,
         CASE WHEN reject_reason IS NULL THEN f[4] END AS fl_num,
         CASE WHEN reject_reason IS NULL THEN f[5] END AS origin,
         CASE WHEN reject_reason IS NULL THEN f[6] END AS dest,
         CASE WHEN reject_reason IS NULL THEN f[7] END AS crs_dep_time,
         CASE WHEN reject_reason IS NULL THEN dep END AS dep_delay,
         CASE WHEN reject_reason IS NULL THEN taxi END AS taxi_out,
         CASE WHEN reject_reason IS NULL THEN arr END AS arr_delay_new,
         CASE WHEN reject_reason IS NULL THEN dist END AS distance,
         reject_reason,
         line, CASE WHEN reject_reason IS NULL THEN arr_t END AS arr_text
  FROM reasoned
), allowed AS (
  SELECT * EXCLUDE (reject_reason, line, arr_text) FROM flights
  WHERE reject_reason IS NULL
    AND origin IN ('SLC', 'SEA', 'EWR', 'MCO', 'BOS', 'CLT', 'LAS', 'PHX', 'SFO', 'IAH', 'LAX', 'DEN', 'DFW', 'ORD', 'ATL')
), labelled AS (
  SELECT *, CASE WHEN arr_delay_new IS NULL OR arr_delay_new = 0.0 THEN 1 ELSE 0 END AS label FROM allowed
)
SELECT * FROM allowed
