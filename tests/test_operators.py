"""Operators: layouts, joins with repeated and null keys, heavy hitters, plans."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from callgrid.operators import joins, layout
from callgrid.plans import calls, subscribers, tacos


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


# --- layouts -----------------------------------------------------------------

@pytest.mark.parametrize("lay", [layout.by_range, layout.by_hash])
def test_layout_keeps_rows_and_groups_keys(spark, odd, lay):
    locs = subscribers.locations(spark, odd)
    laid = lay(locs, "subscriber_id", 3)
    assert laid.rdd.getNumPartitions() == 3
    assert Counter(map(tuple, laid.collect())) == Counter(map(tuple, locs.collect()))
    per_key = (laid.select("subscriber_id", F.spark_partition_id().alias("p"))
               .groupBy("subscriber_id").agg(F.countDistinct("p").alias("n")))
    assert per_key.where("n > 1").count() == 0


def test_range_layout_is_ordered(spark, sf001):
    laid = layout.by_range(subscribers.locations(spark, sf001), "subscriber_id", 3)
    parts = (layout.partition_summary(laid.where(F.col("subscriber_id").isNotNull()),
                                      "subscriber_id").orderBy("partition").collect())
    for a, b in zip(parts, parts[1:]):
        assert a.max_key < b.min_key


def test_cached_layout_is_read_from_cache(spark, sf001):
    laid = subscribers.partition_locations_by_hash(spark, sf001)
    try:
        laid.count()
        upper = subscribers.upper_locations(laid).groupBy("subscriber_id").count()
        plan = _plan(upper)
        assert "InMemoryTableScan" in plan
    finally:
        laid.unpersist()


# --- joins -------------------------------------------------------------------

def test_keep_all_left_equals_left_outer(spark):
    # Made-up keys: duplicates on both sides, a hot key, nulls on both sides.
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")],
                                 "k long, l string")
    right = spark.createDataFrame([(1, "x"), (1, "y")] + [(2, f"h{i}") for i in range(50)]
                                  + [(None, "z"), (9, "w")], "k long, r string")
    got = Counter(map(tuple, joins.keep_all_left(left, right, "k").collect()))
    want = Counter(map(tuple, left.join(right, "k", "left").collect()))
    assert got == want


def test_left_rows_are_inner_plus_unmatched(spark, sf001):
    left = subscribers.subscriber_locations_left(spark, sf001).count()
    inner = subscribers.subscriber_locations_inner(spark, sf001).count()
    alone = subscribers.tarif_join_notes(spark, sf001).count()
    assert left == inner + alone


def test_pairs_per_tarif_sum_to_inner(spark, sf001):
    total = subscribers.locations_per_tarif(spark, sf001).agg(F.sum("n_pairs")).first()[0]
    assert total == subscribers.subscriber_locations_inner(spark, sf001).count()


# --- heavy hitters -------------------------------------------------------------


def test_approx_busiest_minutes_within_bound(spark, sf001):
    expanded = calls.expand_call_minutes(spark, sf001).count()
    exact = {r.minute_ts: r.n_calls for r in calls.minute_call_histogram(spark, sf001).collect()}
    for row in calls.approx_busiest_minutes(spark, sf001).collect():
        assert abs(exact[row.minute_ts] - row.n_calls) <= 0.001 * expanded


def test_approx_distinct_within_five_percent(spark, sf001):
    est = subscribers.approx_distinct_locations(spark, sf001).first()[0]
    exact = subscribers.locations(spark, sf001).where("location IS NOT NULL") \
        .select("location").distinct().count()
    assert abs(est - exact) <= 0.05 * exact


# --- plans -------------------------------------------------------------------

def test_busiest_minutes_plan_shape(spark, sf001):
    plan = _plan(calls.busiest_minutes(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "Generate" in plan
    assert plan.count("hashpartitioning(minute_ts") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_per_group_top_k_limits_before_shuffle(spark, sf001):
    plan = _plan(calls.busiest_minutes_by_source(spark, sf001))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("query", [
    calls.call_file_audit, calls.calls_per_source, calls.busiest_minute_per_date,
    subscribers.subscriber_locations_left, subscribers.locations_per_tarif,
    tacos.taco_order_notes,
])
def test_no_python_in_plan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = calls.busiest_minutes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in plan


def test_incoming_preview_is_a_sub_multiset(spark, sf001):
    preview = Counter(map(tuple, calls.incoming_calls_preview(spark, sf001).collect()))
    records = calls.incoming_calls(calls.exports.csv_records(calls.call_lines(spark, sf001)))
    everything = Counter(map(tuple, records.collect()))
    assert sum(preview.values()) == 20
    assert not preview - everything


def test_approx_distinct_sources_within_five_percent(spark, sf001):
    records = calls._records(spark, sf001)
    exact = {r.call_date: r.n for r in records.where("source IS NOT NULL").groupBy(
        F.to_date("start_time").alias("call_date")).agg(
        F.countDistinct("source").alias("n")).collect()}
    got = {r.call_date: r.n_sources_est
           for r in calls.approx_distinct_sources_per_date(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_duration_percentiles_rank_error(spark, sf001):
    records = calls._records(spark, sf001)
    durations = {}
    for r in records.collect():
        d = (r.end_time - r.start_time).total_seconds()
        durations.setdefault(r.source, []).append(d)
    got = calls.call_duration_percentiles_by_source(spark, sf001).collect()
    assert {r.source for r in got} == set(durations)
    for row in got:
        values = sorted(durations[row.source])
        n = len(values)
        assert row.n_calls == n and row.max_sec == pytest.approx(values[-1])
        for q, v in ((0.5, row.median_sec), (0.95, row.p95_sec)):
            at_most = sum(x <= v + 1e-9 for x in values) / n
            below = sum(x < v - 1e-9 for x in values) / n
            assert at_most >= q - 0.01 and below <= q + 0.01


def test_spread_does_not_look_at_the_input(spark):
    narrow = spark.createDataFrame([(i, f"x{i}") for i in range(100)], "k long, v string").coalesce(1)
    for df in (narrow, narrow.repartition(6)):
        assert layout.spread(df, None, "k") is df
        spread = layout.spread(df, 4, "k")
        assert spread.rdd.getNumPartitions() == 4
        assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, df.collect()))
