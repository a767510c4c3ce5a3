-- validate_call_lines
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
checked AS (
    SELECT file_name, line_no, text AS line,
           CASE WHEN regexp_matches(text, '^\s*$') THEN 'blank'
                WHEN NOT contains(text, ',') THEN 'too_few_fields'
                WHEN start_time IS NULL THEN 'bad_start'
                WHEN end_time IS NULL THEN 'bad_end' END AS reason
    FROM fields
    WHERE NOT starts_with(text, 'starttime')
)
SELECT * FROM checked WHERE reason IS NOT NULL
