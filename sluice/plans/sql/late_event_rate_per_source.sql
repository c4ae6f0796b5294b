WITH marked AS (
  SELECT *, max(time_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30000 AS watermark_ms
  FROM event_feed
), kept AS (SELECT * FROM marked WHERE watermark_ms IS NULL OR time_ms > watermark_ms)
SELECT source_id, make_timestamp((time_ms // 3600000) * 3600000 * 1000) AS hour_start, count(*) AS events,
       count(*) FILTER (WHERE time_ms <= watermark_ms) AS late,
       count(*) FILTER (WHERE time_ms <= watermark_ms) / count(*) AS late_share
FROM marked GROUP BY 1, 2
