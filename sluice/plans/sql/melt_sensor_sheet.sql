WITH firsts AS (
  SELECT source_file, min(line_no) AS first_line FROM sensor_sheet GROUP BY source_file
), body AS (
  SELECT s.* FROM sensor_sheet s JOIN firsts f ON s.source_file = f.source_file AND s.line_no <> f.first_line
), melted AS (
  SELECT line_no, source_file, date, unnest([
    struct_pack(sensor := 'sensor-1', raw := sensor_1), struct_pack(sensor := 'sensor-2', raw := sensor_2),
    struct_pack(sensor := 'sensor-3', raw := sensor_3), struct_pack(sensor := 'sensor-4', raw := sensor_4),
    struct_pack(sensor := 'sensor-5', raw := sensor_5), struct_pack(sensor := 'sensor-6', raw := sensor_6),
    struct_pack(sensor := 'sensor-7', raw := sensor_7), struct_pack(sensor := 'sensor-8', raw := sensor_8),
    struct_pack(sensor := 'sensor-9', raw := sensor_9), struct_pack(sensor := 'sensor-10', raw := sensor_10)]) AS r
  FROM body
), melt AS (
  SELECT line_no, source_file, r.sensor AS sensor, date, r.raw AS raw FROM melted
), t0 AS (
  SELECT line_no, source_file, sensor,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?Z')
              THEN timezone('UTC', try_cast(date AS TIMESTAMPTZ)) END AS ts0,
         regexp_replace(raw, '^\s+|\s+$', '', 'g') AS txt
  FROM melt
), t1 AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)')
                 THEN try_cast(txt AS FLOAT) END AS v0
  FROM t0
), typed AS (
  SELECT line_no, source_file, sensor,
         CASE WHEN ts0 IS NOT NULL AND v0 IS NOT NULL THEN ts0 END AS ts,
         CASE WHEN ts0 IS NOT NULL AND v0 IS NOT NULL AND isfinite(v0) THEN v0 END AS value
  FROM t1
)
SELECT line_no, source_file, sensor, date, raw FROM melt
