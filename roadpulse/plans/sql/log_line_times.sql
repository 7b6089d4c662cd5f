-- Every log line with its field-2 time, or NULL when the field is missing or not a real wall-clock time.
WITH parts AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\r+$', ''), ',') AS f FROM log_lines
)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
            THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS ts
FROM parts
