"""Laws the reports promise to keep, checked at sf0.01 and over the odd tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from callgrid.plans import call_jobs, calls, subscribers, tacos
from callgrid.sources import exports
from tests.compare import multiset
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_audit_kinds_add_up(spark, tables):
    audit = calls.call_file_audit(spark, tables)
    bad = audit.where("n_headers + n_blank + n_bad + n_calls <> n_lines").count()
    assert bad == 0
    assert _sum(audit, "n_lines") == calls.call_lines(spark, tables).count()
    assert _sum(audit, "n_calls") == calls.parse_call_spans(spark, tables).count()


def test_minute_counts_add_up(spark, tables):
    expanded = calls.expand_call_minutes(spark, tables).count()
    assert _sum(calls.minute_call_histogram(spark, tables), "n_calls") == expanded
    assert _sum(calls.minute_load_by_weekday_hour(spark, tables), "n_call_minutes") == expanded


def test_weekday_counts_add_up(spark, tables):
    per_day = {r.dow: r.n_calls for r in calls.calls_per_weekday(spark, tables).collect()}
    assert sum(per_day.values()) == calls.parse_call_spans(spark, tables).count()
    by_date = calls.calls_per_date(spark, tables).groupBy("dow").agg(F.sum("n_calls").alias("n"))
    assert {r.dow: r.n for r in by_date.collect()} == per_day


def test_direction_split_adds_up(spark, tables):
    split = (calls.calls_per_weekday_by_direction(spark, tables).groupBy("dow")
             .agg(F.sum("n_calls").alias("n")))
    records = calls._records(spark, tables)
    per_day = records.groupBy(F.dayofweek(F.to_date("start_time")).alias("dow")).count()
    assert {r.dow: r.n for r in split.collect()} == {r.dow: r["count"] for r in per_day.collect()}


def test_kind_counts_add_up(spark, tables):
    total = tacos.order_lines(spark, tables).count()
    assert _sum(tacos.kind_counts_in_orders(spark, tables), "n_lines") == total
    assert _sum(tacos.taco_order_notes(spark, tables), "n_lines") == total


def test_location_counts_add_up(spark, tables):
    assert (_sum(subscribers.locations_per_subscriber(spark, tables), "n_locations")
            == subscribers.locations(spark, tables).count())
    assert (_sum(subscribers.subscribers_per_tarif(spark, tables), "n_rows")
            == subscribers.subscribers(spark, tables).count())


def test_right_rows_are_inner_plus_orphans(spark, tables):
    right = subscribers.subscriber_locations_right(spark, tables).count()
    inner = subscribers.subscriber_locations_inner(spark, tables).count()
    orphans = subscribers.locations_without_subscriber(spark, tables).count()
    assert right == inner + orphans


def test_text_and_csv_readings_agree_on_clean_calls(spark, tables):
    lines = calls.call_lines(spark, tables)
    spans = exports.call_spans(lines).where("line_no <> 1").select("start_time", "end_time")
    records = exports.csv_records(lines).where("start_time IS NOT NULL AND end_time IS NOT NULL")
    assert spans.exceptAll(records.select("start_time", "end_time")).count() == 0


def test_text_job_side_outputs(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/call_lines.parquet")
    report = call_jobs.run_text_call_reports(lines, tempfile.mkdtemp(prefix="text-job-") + "/out")
    assert report.n_lines == lines.count()
    read = spark.read.parquet
    assert (multiset(read(report.outputs["quarantine"]).collect())
            == multiset(calls.quarantined_lines(spark, sf001).collect()))
    assert ([tuple(r) for r in read(report.outputs["calls_per_weekday"]).orderBy("dow").collect()]
            == [tuple(r) for r in calls.calls_per_weekday(spark, sf001).collect()])
    spans = multiset(calls.parse_call_spans(spark, sf001).collect())
    assert len(report.preview) == 10
    assert not multiset(report.preview) - spans
