WITH raw AS (
  SELECT offset_id, timezone('UTC', ingest_ts) AS ingest_ts, string_split(line, ';') AS f,
         CASE WHEN line IS NULL THEN 0 ELSE len(string_split(line, ';')) END AS n
  FROM fraud_feed
), typed AS (
  SELECT offset_id, ingest_ts, n,
         CASE WHEN n >= 4 AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
              THEN timezone('UTC', try_cast(f[1] AS TIMESTAMPTZ)) END AS ts,
         CASE WHEN n >= 4 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN try_cast(f[2] AS INTEGER) END AS origin,
         CASE WHEN n >= 4 AND regexp_full_match(f[3], '[+-]?[0-9]+') THEN try_cast(f[3] AS INTEGER) END AS target,
         CASE WHEN n >= 4 AND regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS amount
  FROM raw
), reasoned AS (
  SELECT *, CASE WHEN n < 4 THEN 'fields' WHEN ts IS NULL THEN 'ts' WHEN origin IS NULL THEN 'origin'
                 WHEN target IS NULL THEN 'target' WHEN amount IS NULL THEN 'amount' END AS reject_reason
  FROM typed
), parsed AS (
  SELECT offset_id, ingest_ts,
         CASE WHEN reject_reason IS NULL OR reject_reason IN ('origin', 'target', 'amount') THEN ts END AS ts,
         CASE WHEN reject_reason IS NULL OR reject_reason IN ('target', 'amount') THEN origin END AS origin,
         CASE WHEN reject_reason IS NULL OR reject_reason = 'amount' THEN target END AS target,
         CASE WHEN reject_reason IS NULL THEN amount END AS amount,
         reject_reason
  FROM reasoned
), accepted AS (SELECT * FROM parsed WHERE reject_reason IS NULL), marked AS (
  SELECT offset_id, ts,
         max(ts) OVER (ORDER BY offset_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MILLISECOND AS watermark
  FROM accepted
)
SELECT offset_id, ts, watermark, (epoch_us(watermark) - epoch_us(ts)) // 1000 AS behind
FROM marked WHERE ts <= watermark
