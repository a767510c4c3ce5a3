-- unusual_call_hours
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
calls AS (
    SELECT DISTINCT start_time, end_time, source, direction FROM records
),
dates AS (SELECT DISTINCT start_time::DATE AS date FROM calls),
grid AS (
    SELECT s.source, d.date, h.hour, count(c.start_time) AS n
    FROM (SELECT DISTINCT source FROM calls) s CROSS JOIN dates d CROSS JOIN range(24) h(hour)
    LEFT JOIN calls c ON c.source IS NOT DISTINCT FROM s.source AND c.start_time::DATE = d.date
                         AND hour(c.start_time) = h.hour
    GROUP BY ALL
),
judged AS (
    SELECT a.source, a.date + a.hour * INTERVAL 1 HOUR AS hour_start, a.n AS n_calls, median(b.n)::DOUBLE AS expected
    FROM grid a JOIN grid b ON a.source IS NOT DISTINCT FROM b.source AND a.hour = b.hour
                               AND dayofweek(a.date) = dayofweek(b.date) AND a.date <> b.date
    GROUP BY ALL
)
SELECT * FROM judged WHERE abs(n_calls - expected) > 5 * sqrt(greatest(expected, 1))
