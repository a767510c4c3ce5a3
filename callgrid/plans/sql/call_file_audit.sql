-- call_file_audit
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
kinds AS (
    SELECT file_name, landed_at, start_time,
           CAST(regexp_extract(file_name, 'exports/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS file_date,
           CASE WHEN starts_with(text, 'starttime') THEN 'header'
                WHEN regexp_matches(text, '^\s*$') THEN 'blank'
                WHEN start_time IS NOT NULL AND end_time IS NOT NULL THEN 'call'
                ELSE 'bad' END AS kind
    FROM fields
)
SELECT file_name, max(landed_at) AS landed_at, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE kind = 'header')::BIGINT AS n_headers,
       count(*) FILTER (WHERE kind = 'blank')::BIGINT AS n_blank,
       count(*) FILTER (WHERE kind = 'bad')::BIGINT AS n_bad,
       count(*) FILTER (WHERE kind = 'call')::BIGINT AS n_calls,
       count(*) FILTER (WHERE kind = 'call' AND CAST(start_time AS DATE) < file_date)::BIGINT AS n_late
FROM kinds GROUP BY file_name
