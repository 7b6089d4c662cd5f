-- Typed rows of the visible .txt log files; empty lines skipped, coordinates NULL unless finite decimals.
WITH sel AS (
  SELECT file_name, line_no, regexp_replace(line, '\r+$', '') AS clean FROM log_lines
  WHERE suffix(file_name, '.txt') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
), parts AS (
  SELECT file_name, line_no, string_split(clean, ',') AS f FROM sel WHERE clean <> ''
)
SELECT file_name, line_no, f[1] AS taxi_id, f[2] AS datetime,
       CASE WHEN regexp_full_match(trim(f[3]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS longitude,
       CASE WHEN regexp_full_match(trim(f[4]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(f[4]) AS DOUBLE)) THEN TRY_CAST(trim(f[4]) AS DOUBLE) END AS latitude
FROM parts
