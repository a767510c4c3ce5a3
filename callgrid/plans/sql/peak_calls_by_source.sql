-- peak_calls_by_source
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
events AS (
    SELECT source, instant, sum(change) AS change, sum(starts) AS starts
    FROM (SELECT source, start_time AS instant, 1 AS change, 1 AS starts FROM calls WHERE end_time > start_time
          UNION ALL
          SELECT source, end_time, -1, 0 FROM calls WHERE end_time > start_time)
    GROUP BY source, instant
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY source ORDER BY instant) AS level FROM events
),
peaks AS (
    SELECT source, sum(starts)::BIGINT AS n_calls, max(level)::BIGINT AS peak_calls,
           arg_min(instant, (-level, instant)) AS peak_start
    FROM levels GROUP BY source
)
SELECT source, n_calls, peak_calls, peak_start,
       (SELECT min(l.instant) FROM levels l WHERE l.source IS NOT DISTINCT FROM p.source
                                         AND l.instant > p.peak_start AND l.level < p.peak_calls) AS peak_end
FROM peaks p
