WITH raw AS (
  SELECT offset_id, city, timezone('UTC', ingest_ts) AS ingest_ts, line,
         CASE WHEN line IS NULL THEN 0 ELSE len(string_split(line, ' ')) END AS n,
         string_split(line, ' ') AS tok
  FROM city_transfers
), typed AS (
  SELECT offset_id, city, ingest_ts, n,
         CASE WHEN n >= 3 THEN tok[1] END AS source_token,
         CASE WHEN n >= 3 THEN tok[2] END AS target_token,
         CASE WHEN n >= 3 AND regexp_full_match(tok[1], '[+-]?[0-9]+') THEN try_cast(tok[1] AS BIGINT) END AS source,
         CASE WHEN n >= 3 AND regexp_full_match(tok[2], '[+-]?[0-9]+') THEN try_cast(tok[2] AS BIGINT) END AS target,
         CASE WHEN n >= 3 THEN coalesce(CASE WHEN regexp_full_match(tok[3], '[+-]?[0-9]+') THEN try_cast(tok[3] AS BIGINT) END, 0) END AS amount
  FROM raw
), parsed AS (
  SELECT offset_id, city, ingest_ts, source_token, target_token, source, target, amount,
         CASE WHEN n < 3 THEN 'fields'
              WHEN source IS NULL OR target IS NULL OR source = -1 OR target = -1 THEN 'account' END AS reject_reason
  FROM typed
), buckets AS (
  SELECT city, make_timestamp(CAST(floor(epoch_us(ingest_ts) / 10000000) AS BIGINT) * 10000000) AS bucket_start,
         sum(amount)::BIGINT AS volume, count(*) AS transfers
  FROM parsed WHERE reject_reason IS DISTINCT FROM 'fields' GROUP BY 1, 2
)
SELECT * FROM buckets
