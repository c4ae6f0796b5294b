WITH messages AS (
  SELECT offset_id, any_value(timezone('UTC', ingest_ts)) AS ingest_ts, any_value(string_split(line, ' ')) AS tok
  FROM city_transfers WHERE line IS NOT NULL GROUP BY offset_id
), typed AS (
  SELECT ingest_ts::DATE AS day,
         CASE WHEN regexp_full_match(tok[1], '[+-]?[0-9]+') THEN try_cast(tok[1] AS BIGINT) END AS source,
         CASE WHEN regexp_full_match(tok[2], '[+-]?[0-9]+') THEN try_cast(tok[2] AS BIGINT) END AS target,
         coalesce(CASE WHEN regexp_full_match(tok[3], '[+-]?[0-9]+') THEN try_cast(tok[3] AS BIGINT) END, 0)::HUGEINT AS amount
  FROM messages WHERE len(tok) >= 3
), entries AS (
  SELECT source AS account, day, amount AS sent, 0::HUGEINT AS received, 1 AS n FROM typed
  WHERE source <> -1 AND target <> -1
  UNION ALL
  SELECT target, day, 0, amount, (source <> target)::INT FROM typed WHERE source <> -1 AND target <> -1
), days AS (
  SELECT account, day, sum(sent) AS sent, sum(received) AS received, sum(n)::BIGINT AS transfers
  FROM entries GROUP BY account, day
)
SELECT account, day, sent::DECIMAL(38,0), received::DECIMAL(38,0), transfers,
       sum(received - sent) OVER (PARTITION BY account ORDER BY day)::DECIMAL(38,0) AS balance
FROM days
