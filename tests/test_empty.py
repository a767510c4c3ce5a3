"""Empty tables: totals are zero, counts are zero, reports are empty, nothing fails."""

from __future__ import annotations

import tempfile

import pytest

from callgrid.plans import call_jobs, calls, listings, subscribers, tacos
from tests import samples

TABLES = {
    "call_lines": samples.CALL_LINES_SCHEMA,
    "subscribers": samples.SUBSCRIBERS_SCHEMA,
    "subscriber_locations": samples.LOCATIONS_SCHEMA,
    "listings": samples.LISTINGS_SCHEMA,
    "zip_index": samples.ZIP_SCHEMA,
    "menu": samples.MENU_SCHEMA,
    "taco_order_lines": samples.ORDER_SCHEMA,
}


@pytest.fixture(scope="module")
def empty(spark):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_totals_are_zero(spark, empty):
    assert tacos.menu_total_price(spark, empty).first().total == 0.0
    assert tacos.order_total_price(spark, empty).first().total == 0.0
    counts = subscribers.count_subscribers_and_locations(spark, empty).first()
    assert (counts.n_subscribers, counts.n_locations) == (0, 0)


@pytest.mark.parametrize("query", [
    calls.busiest_minutes, calls.calls_per_weekday, calls.call_file_audit,
    calls.busiest_minutes_by_source, calls.approx_busiest_minutes,
    calls.busiest_minute_per_date, call_jobs.text_call_reports,
    subscribers.subscriber_locations_left, subscribers.locations_per_tarif,
    listings.price_summary_by_zip, tacos.taco_order_notes, tacos.menu_by_price,
])
def test_reports_are_empty(spark, empty, query):
    assert query(spark, empty).collect() == []
