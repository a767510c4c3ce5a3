-- drop_header_lines
SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS line
FROM call_lines
WHERE NOT starts_with(regexp_replace(line, '\r$', ''), 'starttime')
