-- busiest_minute_per_date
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
expanded AS (
    SELECT file_name, line_no, unnest(CASE WHEN date_trunc('minute', end_time) + INTERVAL 1 MINUTE >= date_trunc('minute', start_time)
                THEN generate_series(date_trunc('minute', start_time),
                                     date_trunc('minute', end_time) + INTERVAL 1 MINUTE,
                                     INTERVAL 1 MINUTE)
                ELSE []::TIMESTAMP[] END) AS minute_ts
    FROM calls
),
histogram AS (
    SELECT minute_ts, count(*) AS n_calls FROM expanded GROUP BY minute_ts
),
ranked AS (
    SELECT CAST(minute_ts AS DATE) AS minute_date, minute_ts, n_calls,
           row_number() OVER (PARTITION BY CAST(minute_ts AS DATE) ORDER BY n_calls DESC, minute_ts) AS r
    FROM histogram
)
SELECT minute_date, minute_ts, n_calls::BIGINT AS n_calls FROM ranked WHERE r = 1
