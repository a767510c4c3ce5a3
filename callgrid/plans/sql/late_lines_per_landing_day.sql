-- late_lines_per_landing_day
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
),
dated AS (
    SELECT c.*, f.landed_at,
           CAST(regexp_extract(c.file_name, 'exports/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS file_date
    FROM calls c JOIN fields f ON c.file_name = f.file_name AND c.line_no = f.line_no
)
SELECT CAST(landed_at AS DATE) AS landed_date,
       CAST(file_date - CAST(start_time AS DATE) AS INTEGER) AS days_late,
       count(*)::BIGINT AS n_lines
FROM dated WHERE CAST(start_time AS DATE) < file_date GROUP BY ALL
