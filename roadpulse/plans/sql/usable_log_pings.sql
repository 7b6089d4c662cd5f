-- Shared body: log lines with exactly four fields, a real time and finite decimal coordinates.
WITH parts AS (
  SELECT file_name, line_no, regexp_replace(line, '\r+$', '') AS line,
         string_split(regexp_replace(line, '\r+$', ''), ',') AS f
  FROM log_lines
), typed AS (
  SELECT file_name, line_no, line, len(f) AS n, f[1] AS taxi_id,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS ts,
         CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS longitude,
         CASE WHEN regexp_full_match(trim(f[4]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(trim(f[4]) AS DOUBLE)) THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS latitude
  FROM parts
)
SELECT * FROM typed WHERE n = 4 AND ts IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL
