-- scan_call_lines
SELECT regexp_replace(line, '\r$', '') AS value FROM call_lines
