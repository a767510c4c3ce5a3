"""Edge cases of the column expressions: grids, weekdays, strict times, line tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from callgrid.functions import (
    add_minutes,
    bad_reason,
    grid_size,
    is_header,
    line_kind,
    minute_after,
    minute_floor,
    minute_grid,
    parse_time,
    strip_cr,
    weekday_label,
    weekday_number,
)
from callgrid.functions.lines import end_text, start_text


def t(h, m, s=0, us=0, day=3):
    return dt.datetime(2025, 3, day, h, m, s, us)


GRID_CASES = [
    (t(10, 0, 10), t(10, 0, 20), [t(10, 0), t(10, 1)]),
    (t(10, 0, 0), t(10, 0, 0), [t(10, 0), t(10, 1)]),
    (t(10, 0, 30), t(10, 2, 0), [t(10, 0), t(10, 1), t(10, 2), t(10, 3)]),
    (t(10, 0, 30), t(10, 0, 10), [t(10, 0), t(10, 1)]),
    (t(10, 0, 30), t(9, 59, 30), [t(10, 0)]),
    (t(10, 0, 30), t(9, 58, 30), []),
    (None, t(10, 0), []),
    (t(10, 0), None, []),
]


@pytest.mark.parametrize("start,end,expected", GRID_CASES)
def test_minute_grid(spark, start, end, expected):
    df = spark.createDataFrame([(start, end)], "s timestamp_ntz, e timestamp_ntz")
    row = df.select(minute_grid("s", "e").alias("g"), grid_size("s", "e").alias("n")).first()
    assert row.g == expected
    assert row.n == len(expected)


def test_minute_bounds_ignore_session_zone(spark):
    # 02:30 on a spring-forward day exists as a zoneless wall-clock time.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30, 45, 123),)], "ts timestamp_ntz")
        row = df.select(minute_floor("ts").alias("f"), minute_after("ts").alias("a"),
                        add_minutes("ts", 1).alias("p")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.f == dt.datetime(2025, 3, 9, 2, 30)
    assert row.a == dt.datetime(2025, 3, 9, 2, 31)
    assert row.p == dt.datetime(2025, 3, 9, 2, 31, 45, 123)


def test_minute_after_is_not_a_ceiling(spark):
    df = spark.createDataFrame([(t(10, 2, 0),)], "ts timestamp_ntz")
    assert df.select(minute_after("ts")).first()[0] == t(10, 3)


def test_weekdays_saturday_into_sunday(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 8, 23, 59), dt.datetime(2025, 3, 9, 0, 30))],
                               "s timestamp_ntz, e timestamp_ntz")
    row = df.select(weekday_number("s").alias("n"), weekday_label(weekday_number("s")).alias("d"),
                    weekday_number("e").alias("n2")).first()
    assert (row.n, row.d, row.n2) == (7, "SAT", 1)


@pytest.mark.parametrize("text,expected", [
    ("2025-03-03 10:00:00.123", t(10, 0, 0, 123000)),
    ("2025-03-03 10:00:00", t(10, 0, 0)),
    ("2025-03-03T10:00:00.5", t(10, 0, 0, 500000)),
    ("2025-03-03 10:00:00.123456", t(10, 0, 0, 123456)),
    ("2025-03-03 10:00:00.1234567", None),
    ("2025-03-03 10:00", None),
    ("2025-03-03", None),
    ("2025-13-03 10:00:00", None),
    ("2025-02-30 10:00:00", None),
    ("2025-03-03 24:00:00", None),
    (" 2025-03-03 10:00:00", None),
    ("2025-03-03 10:00:00 ", None),
    ("N/A", None),
    ("", None),
    (None, None),
])
def test_parse_time_is_strict(spark, text, expected):
    df = spark.createDataFrame([(text,)], "x string")
    assert df.select(parse_time("x")).first()[0] == expected


@pytest.mark.parametrize("line,kind,reason", [
    ("starttime,endtime,source,direction", "header", None),
    ("starttime", "header", None),
    ("StartTime,endtime", "bad", "bad_start"),
    ("", "blank", "blank"),
    ("   \t", "blank", "blank"),
    ("\r", "blank", "blank"),
    ("2025-03-03 10:00:00", "bad", "too_few_fields"),
    ("N/A,2025-03-03 10:00:00,X,IN", "bad", "bad_start"),
    ("2025-03-03 10:00:00,,X,IN", "bad", "bad_end"),
    ("2025-03-03 10:00:00,2025-03-03T10:01:00,X,IN\r", "call", None),
    ('2025-03-03 10:00:00,2025-03-03 10:01:00,"HUB, WEST",IN', "call", None),
    ("2025-03-03 10:00:00,2025-03-03 10:0", "bad", "bad_end"),
])
def test_line_classes(spark, line, kind, reason):
    df = spark.createDataFrame([(line,)], "line string").select(strip_cr("line").alias("t"))
    times = df.select("t", parse_time(start_text("t")).alias("s"), parse_time(end_text("t")).alias("e"))
    why = bad_reason("t", "s", "e")
    row = times.select(line_kind(is_header("t"), why).alias("k"), why.alias("r")).first()
    assert (row.k, row.r) == (kind, reason)


def _grid_by_hand(start, end):
    lo = start.replace(second=0, microsecond=0)
    hi = end.replace(second=0, microsecond=0) + dt.timedelta(minutes=1)
    out = []
    while lo <= hi:
        out.append(lo)
        lo += dt.timedelta(minutes=1)
    return out


def test_minute_grid_matches_brute_force(spark):
    rng = random.Random(11)
    base = dt.datetime(2025, 3, 8, 22, 0)
    pairs = []
    for _ in range(500):
        start = base + dt.timedelta(seconds=rng.randint(0, 3 * 86400),
                                    microseconds=rng.randint(0, 999999))
        shape = rng.random()
        if shape < 0.1:
            end = start
        elif shape < 0.3:
            end = start - dt.timedelta(seconds=rng.randint(0, 300))
        elif shape < 0.35:
            end = start + dt.timedelta(hours=rng.randint(1, 30))
        else:
            end = start + dt.timedelta(seconds=rng.randint(0, 900),
                                       microseconds=rng.randint(0, 999999))
        pairs.append((start, end))
    df = spark.createDataFrame(pairs, "s timestamp_ntz, e timestamp_ntz")
    got = df.select("s", "e", minute_grid("s", "e").alias("g"),
                    grid_size("s", "e").alias("n")).collect()
    for row in got:
        expected = _grid_by_hand(row.s, row.e)
        assert row.g == expected
        assert row.n == len(expected)
