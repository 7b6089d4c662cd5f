-- Earliest valid time of each visible .txt log file, its rank (ties by name) and its time-prefixed name.
WITH parts AS (
  SELECT file_name, string_split(regexp_replace(line, '\r+$', ''), ',') AS f FROM log_lines
  WHERE suffix(file_name, '.txt') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
), times AS (
  SELECT file_name,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS ts
  FROM parts
), earliest AS (
  SELECT file_name, min(ts) AS earliest_ts FROM times GROUP BY file_name HAVING min(ts) IS NOT NULL
)
SELECT file_name, earliest_ts,
       row_number() OVER (ORDER BY earliest_ts, file_name) AS position,
       strftime(earliest_ts, '%Y%m%d_%H%M%S') || '-' || file_name AS new_name
FROM earliest
