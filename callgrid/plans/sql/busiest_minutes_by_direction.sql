-- busiest_minutes_by_direction
WITH raw AS (
    SELECT regexp_replace(line, '\r$', '') AS text FROM call_lines
    WHERE line_no <> 1 AND NOT regexp_matches(regexp_replace(line, '\r$', ''), '^[\x00-\x20]*$')
),
split AS (
    SELECT regexp_extract_all(text || ',', '("(?:[^"]|"")*" *|[^,]*),', 1) AS f FROM raw
),
unquoted AS (
    SELECT list_transform(f, lambda x: CASE WHEN length(rtrim(x, ' ')) >= 2 AND starts_with(x, '"')
                                            AND ends_with(rtrim(x, ' '), '"')
                                       THEN replace(rtrim(x, ' ')[2:-2], '""', '"') ELSE x END) AS f
    FROM split
),
texts AS (
    SELECT nullif(f[1], '') AS s, nullif(f[2], '') AS e, nullif(f[3], '') AS source,
           nullif(f[4], '') AS direction
    FROM unquoted
),
all_records AS (
    SELECT CASE WHEN regexp_matches(s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$') THEN try_cast(s AS TIMESTAMP) END AS start_time,
           CASE WHEN regexp_matches(e, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$') THEN try_cast(e AS TIMESTAMP) END AS end_time,
           source, direction
    FROM texts
),
records AS (
    SELECT * FROM all_records WHERE start_time IS NOT NULL AND end_time IS NOT NULL
),
expanded AS (
    SELECT direction, unnest(CASE WHEN date_trunc('minute', end_time) + INTERVAL 1 MINUTE >= date_trunc('minute', start_time)
                THEN generate_series(date_trunc('minute', start_time),
                                     date_trunc('minute', end_time) + INTERVAL 1 MINUTE,
                                     INTERVAL 1 MINUTE)
                ELSE []::TIMESTAMP[] END) AS minute_ts FROM records
),
counted AS (
    SELECT direction, minute_ts, count(*) AS n_calls FROM expanded GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY direction ORDER BY n_calls DESC, minute_ts) AS rank
    FROM counted
)
SELECT direction, CAST(rank AS INTEGER) AS rank, minute_ts, n_calls::BIGINT AS n_calls
FROM ranked WHERE rank <= 10
