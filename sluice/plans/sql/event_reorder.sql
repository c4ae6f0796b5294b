WITH marked AS (
  SELECT *, max(time_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000 AS watermark_ms
  FROM event_feed
), kept AS (SELECT * FROM marked WHERE watermark_ms IS NULL OR time_ms > watermark_ms)
SELECT seq, source_id, time_ms, some_data, row_number() OVER (ORDER BY time_ms, seq) AS rank FROM kept
