"""Small worked examples run through the named queries."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from callgrid.operators import minutes
from callgrid.plans import call_jobs, calls, listings, subscribers, tacos
from tests.samples import CALL_SAMPLE, write_samples


@pytest.fixture(scope="module")
def samples(spark):
    return write_samples(spark, tempfile.mkdtemp(prefix="samples-"))


def at(day, hour, minute):
    return dt.datetime(2025, 3, day, hour, minute) if day else dt.datetime(2025, 2, 28, hour, minute)


BUSIEST = [(at(0, 23, 59), 3), (at(1, 0, 0), 3), (at(0, 23, 58), 2), (at(1, 0, 1), 1), (at(1, 0, 2), 1),
           (at(1, 8, 0), 1), (at(1, 8, 1), 1), (at(1, 8, 5), 1), (at(2, 12, 0), 1), (at(2, 12, 1), 1)]
WEEKDAYS = [(1, "SUN", 1), (6, "FRI", 3), (7, "SAT", 3)]


def test_busiest_minutes_order(spark, samples):
    assert [tuple(r) for r in calls.busiest_minutes(spark, samples).collect()] == BUSIEST


def test_text_job_keeps_its_outputs(spark, samples, tmp_path):
    lines = calls.call_lines(spark, samples).unionByName(
        calls.call_lines(spark, samples).limit(1).selectExpr(
            "file_name", "landed_at", "99 AS line_no", "'no call' AS line"))
    report = call_jobs.run_text_call_reports(lines, str(tmp_path / "out"))
    assert report.n_lines == 9 and len(report.preview) == 7
    assert [tuple(r) for r in report.busiest.collect()] == BUSIEST
    bad = spark.read.parquet(report.outputs["quarantine"]).collect()
    assert [(r.line_no, r.line, r.reason) for r in bad] == [(99, "no call", "too_few_fields")]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_reports_over_files(spark, tmp_path, compression):
    spark.createDataFrame([(t,) for t in CALL_SAMPLE], "line string").coalesce(1).write.text(
        str(tmp_path / "calls"), compression=compression)
    rows = [tuple(r) for r in call_jobs.file_call_reports(spark, str(tmp_path / "calls")).collect()]
    assert rows[0] == ("lines", 1, None, 8)
    assert rows[1:11] == [("minute", i + 1, f"{minute:%Y-%m-%d %H:%M}", n)
                          for i, (minute, n) in enumerate(BUSIEST)]
    assert sorted(rows[11:]) == [("weekday", *day) for day in WEEKDAYS]


def test_a_call_of_many_years(spark):
    start, end = dt.datetime(1990, 1, 1), dt.datetime(2020, 1, 1)
    call = spark.createDataFrame([(start, end)], "start_time timestamp_ntz, end_time timestamp_ntz")
    found = minutes.expand_minutes(call).selectExpr(
        "count(*) n", "count(DISTINCT minute_ts) d", "min(minute_ts) low", "max(minute_ts) high").first()
    n = (end - start) // dt.timedelta(minutes=1) + 2
    assert tuple(found) == (n, n, start, end + dt.timedelta(minutes=1))


def test_weekday_and_incoming(spark, samples):
    assert [tuple(r) for r in calls.calls_per_weekday(spark, samples).collect()] == WEEKDAYS
    preview = calls.incoming_calls_preview(spark, samples).collect()
    assert len(preview) == 3
    assert all(r.start_time == r.start_time_2 and r.direction == "IN" for r in preview)


def test_joins(spark, samples):
    assert subscribers.subscriber_locations_inner(spark, samples).count() == 5
    assert subscribers.subscriber_locations_right(spark, samples).count() == 7
    left = subscribers.subscriber_locations_left(spark, samples).collect()
    assert len(left) == 6 and [r.location for r in left if r.subscriber_id == 13] == [None]
    alone = subscribers.tarif_join_notes(spark, samples).collect()
    assert [tuple(r) for r in alone] == [(13, None, None)]


def test_filters(spark, samples):
    assert subscribers.locations_for_subscriber(spark, samples, 11).count() == 2
    assert subscribers.locations_at_least(spark, samples, 12).count() == 2
    assert subscribers.subscribers_below(spark, samples, 12).count() == 2
    named = subscribers.subscribers_named(spark, samples, "Ada").collect()
    assert [(r.subscriber_id, r.tarif.tarif) for r in named] == [(11, 1)]
    counts = {r.subscriber_id: r.n_locations
              for r in subscribers.locations_per_subscriber(spark, samples).collect()}
    assert counts == {11: 2, 12: 1, None: 1, 99: 1}


def test_menu_and_order(spark, samples):
    assert tacos.menu_total_price(spark, samples).first().total == pytest.approx(8.5)
    assert tacos.menu_by_price(spark, samples).count() == 3
    assert sorted(r.kind for r in tacos.menu_at_price(spark, samples, 2.25).collect()) == ["Bean", "Fish"]
    assert tacos.menu_at_price(spark, samples, 9.99).count() == 0
    groups = {r.kind: r.n_lines for r in tacos.taco_order_notes(spark, samples).collect()}
    assert groups == {"Fish": 3, "fish": 1, None: 1}
    counts = {tuple(r) for r in tacos.kind_price_counts_in_orders(spark, samples).collect()}
    assert counts == {("Fish", 2.25, 2), ("Fish", 2.0, 1), ("fish", 2.25, 1), (None, None, 1)}


def test_listings(spark, samples):
    def by_zip(df, col):
        return {r.zip: r[col] for r in df.collect()}
    assert by_zip(listings.max_price_by_zip(spark, samples), "max_price") == {70: 16, 71: 15, None: 40, 72: 20}
    assert by_zip(listings.avg_price_by_zip(spark, samples), "avg_price") == {
        70: 15.5, 71: 15.0, None: 40.0, 72: 20.0}
    sums = [tuple(r) for r in listings.sum_price_above_15_by_zip(spark, samples).collect()]
    assert sums == [(None, 40), (70, 16), (72, 40)]
    assert by_zip(listings.count_price_above_15_by_zip(spark, samples), "n_above") == {None: 1, 70: 1, 72: 2}
    joined = listings.dataframe_notes(spark, samples)
    assert joined.columns == ["zip", "street", "price", "price_index"] and joined.count() == 6
    assert [r.zip for r in listings.zips_without_listings(spark, samples).collect()] == [73]
