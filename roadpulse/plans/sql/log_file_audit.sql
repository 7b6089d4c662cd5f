-- Per log file: lines, usable pings, their time range, usable lines of other taxis, and selection.
WITH usable AS ({usable_log_pings}),
per_file AS (
  SELECT file_name, count(*) AS usable, min(ts) AS first_ts, max(ts) AS last_ts,
         count(*) FILTER (WHERE taxi_id <> split_part(file_name, '.', 1)) AS foreign_pings
  FROM usable GROUP BY file_name
), totals AS (
  SELECT file_name, count(*) AS lines FROM log_lines GROUP BY file_name
)
SELECT t.file_name, t.lines, coalesce(p.usable, 0) AS usable, p.first_ts, p.last_ts,
       coalesce(p.foreign_pings, 0) AS "foreign",
       suffix(t.file_name, '.txt') AND NOT starts_with(t.file_name, '_') AND NOT starts_with(t.file_name, '.') AS selected
FROM totals t LEFT JOIN per_file p USING (file_name)
