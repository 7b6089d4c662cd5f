-- Usable pings of the visible .txt files ranked by time, taxi id, file name and line number.
WITH usable AS ({usable_log_pings})
SELECT file_name, line_no, line,
       row_number() OVER (ORDER BY ts, taxi_id, file_name, line_no) AS position
FROM usable
WHERE suffix(file_name, '.txt') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
