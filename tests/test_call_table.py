"""The stored call table over several loads, and reports over single calls."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from callgrid.plans import calls, forecast
from tests.conftest import data_dir
from tests.samples import CALL_LINES_SCHEMA

HEADER = "starttime,endtime,source,direction"

# Made up for the test: a call logged twice in one file and again two days later, one over
# midnight, a late one, a record without an end.
FILES = {
    "exports/2025-03-01/switch-001-001.csv": [
        "2025-03-01 10:00:00,2025-03-01 10:01:00,NORTH,IN", "2025-03-01 10:00:00,2025-03-01 10:01:00,NORTH,IN",
        "2025-03-01 23:59:00,2025-03-02 00:01:00,,OUT"],
    "exports/2025-03-02/switch-001-001.csv": ["2025-03-02 08:00:00,,NORTH,IN", "2025-03-02 09:00:00,2025-03-02 09:00:00,NORTH,IN"],
    "exports/2025-03-03/switch-001-001.csv": [
        "2025-03-01 10:00:00,2025-03-01 10:01:00,NORTH,IN", "2025-03-03 10:00:00,2025-03-03 10:01:00,north ,IN"],
}


def lines_of(spark, *days: int):
    rows = [(name, dt.datetime.fromisoformat(f"{name[8:18]} 23:59:59"), i, line)
            for day, (name, lines) in enumerate(FILES.items(), 1) if day in days
            for i, line in enumerate([HEADER, *lines], 1)]
    return spark.createDataFrame(rows, CALL_LINES_SCHEMA)


def content(table) -> list:
    return sorted(map(str, table.calls().collect()))


def test_copies_far_apart_are_counted_in_several_tasks(spark, tmp_path):
    # Calls made up for the test: one stands three times in its file, 100,000 lines apart.
    source = F.when(F.col("id") % 100_000 == 5, "COPY").otherwise(F.col("id").cast("string"))
    lines = spark.range(0, 300_000, 1, 1).select(
        F.lit("exports/2025-03-01/switch-001-001.csv").alias("file_name"), F.lit("2025-03-02").cast("timestamp_ntz").alias("landed_at"),
        F.col("id").cast("int").alias("line_no"), F.concat(F.lit("2025-03-01 10:00:00,2025-03-01 10:01:00,"), source).alias("line"))
    lines.write.parquet(str(tmp_path / "call_lines.parquet"))
    found = calls.duplicate_call_lines(spark, str(tmp_path))
    assert [(r.line[40:], r.n_copies, r.first_line_no) for r in found.collect()] == [("COPY", 3, 5)]
    assert found.rdd.getNumPartitions() == 3


def at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 3, 1, hour, minute)


def weekly_calls(spark, extra=()):
    """Five weeks with as many calls in an hour as the hour's number, and some more."""
    begin = dt.datetime(2025, 3, 3)
    hours = [(begin + dt.timedelta(hours=h), h % 24) for h in range(5 * 168)] + list(extra)
    return spark.createDataFrame(hours, "start_time timestamp_ntz, n int").selectExpr(
        "start_time", "explode(array_repeat(1, n)) AS one")


def test_forecast_withstands_a_burst_and_ignores_held_out_calls(spark):
    burst = (dt.datetime(2025, 3, 26, 9, 30), 500)
    plain = forecast.forecast_last_week(weekly_calls(spark, [burst]))
    assert (plain.error, plain.error_of_week_before) == (0.0, 500.0)
    expected = sorted(map(tuple, plain.hours.select("hour_start", "forecast").collect()))
    assert len(expected) == 168 and [f for _, f in expected] == [float(h % 24) for h in range(168)]
    changed = forecast.forecast_last_week(weekly_calls(spark, [burst, (dt.datetime(2025, 4, 2, 3), 70)]))
    assert sorted(map(tuple, changed.hours.select("hour_start", "forecast").collect())) == expected
    assert changed.error == 70.0


def test_forecast_without_a_past(spark):
    one_day = spark.createDataFrame([(at(9),), (at(9, 5),)], "start_time timestamp_ntz")
    report = forecast.forecast_last_week(one_day)
    assert sorted({(r.n_calls, r.forecast) for r in report.hours.collect()}) == [(0, 0.0), (2, 0.0)]
    assert forecast.forecast_last_week(one_day.limit(0)) is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_the_week_before(spark, scale):
    report = forecast.forecast_last_week(forecast.parse_call_spans(spark, data_dir(scale)))
    assert report.hours.count() == 168 and report.error < report.error_of_week_before
