WITH latest AS (
  SELECT airport, version, weights, timezone('UTC', written_ts) AS written_ts, change_id FROM (
    SELECT *, row_number() OVER (PARTITION BY airport ORDER BY written_ts DESC, version DESC, change_id DESC) AS rn
    FROM model_changelog) WHERE rn = 1 AND weights IS NOT NULL
)
SELECT * FROM latest
