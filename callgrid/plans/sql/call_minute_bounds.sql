-- call_minute_bounds
WITH lines AS (
    SELECT file_name, line_no, landed_at, regexp_replace(line, '\r$', '') AS text
    FROM call_lines
),
fields AS (
    SELECT *,
           CASE WHEN regexp_matches(split_part(text, ',', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$')
                THEN try_cast(split_part(text, ',', 1) AS TIMESTAMP) END AS start_time,
           CASE WHEN regexp_matches(split_part(text, ',', 2), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$')
                THEN try_cast(split_part(text, ',', 2) AS TIMESTAMP) END AS end_time
    FROM lines
),
calls AS (
    SELECT file_name, line_no, text, start_time, end_time
    FROM fields
    WHERE NOT starts_with(text, 'starttime') AND start_time IS NOT NULL AND end_time IS NOT NULL
)
SELECT file_name, line_no, date_trunc('minute', start_time) AS start_minute,
       date_trunc('minute', end_time) + INTERVAL 1 MINUTE AS end_next_minute,
       start_time + INTERVAL 1 MINUTE AS start_plus_one
FROM calls
