"""Every step of the walk-through jobs, the review output and the stored summaries."""

from __future__ import annotations

import tempfile

import pytest

from callgrid.plans import listings, subscribers, tacos
from tests.samples import LISTINGS, LOCATIONS, MENU, SUBSCRIBERS, write_samples


@pytest.fixture(scope="module")
def samples(spark):
    return write_samples(spark, tempfile.mkdtemp(prefix="samples-"))


def test_order_steps(spark, samples):
    notes = tacos.run_taco_order_notes(tacos.menu(spark, samples), tacos.order_lines(spark, samples))
    steps = notes.steps
    assert (steps["menu total"], steps["order total"]) == (8.5, 8.75)
    assert sorted((r.price or 0, r.kinds) for r in steps["menu by price"]) == [
        (0, ["Egg"]), (2.25, ["Bean", "Fish"]), (4.0, ["Plum"])]
    assert sorted(map(tuple, steps["menu at default price"])) == sorted(m for m in MENU if m[1] == 2.25)
    assert len(steps["lines mapped to kind"]) == 5
    assert all(r[0] == r[1] for r in steps["lines mapped to kind"])
    assert notes.result.count() == 3


def test_join_steps(spark, samples):
    notes = subscribers.run_tarif_join_notes(subscribers.subscribers(spark, samples),
                                             subscribers.locations(spark, samples))
    assert notes.steps == {
        "subscribers": len(SUBSCRIBERS), "locations": len(LOCATIONS), "locations join subscribers": 5,
        "subscribers join locations": 5, "subscribers right outer join locations": 7,
        "subscribers left outer join locations": 6, "locations left outer join subscribers": 7}
    assert [r.subscriber_id for r in notes.result.collect()] == [13]


def test_layout_steps_and_their_caches(spark, samples):
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    notes = subscribers.run_location_partition_notes(subscribers.locations(spark, samples))
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept + 2
    for name in ("range partitions", "hash partitions"):
        assert sum(p.n_rows for p in notes.steps[name]) == len(LOCATIONS)
    ranges = [(p.min_key, p.max_key) for p in notes.steps["range partitions"] if p.min_key]
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    names = sorted(text.upper() for _, text in LOCATIONS)
    assert sorted(r.location_upper for r in notes.steps["range layout, upper-cased"]) == names
    notes.release()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept
    assert sorted(r.location_upper for r in notes.result.collect()) == names


def test_dataframe_steps(spark, samples):
    notes = listings.run_dataframe_notes(spark, samples)
    assert {name: len(rows) for name, rows in notes.steps.items()} == {
        "subscribers": 4, "locations of one id": 0, "locations at or above a bound": 0,
        "subscribers below a bound": 4, "subscribers with one name": 0, "locations per id": 4,
        "highest price per zip": 4, "mean price per zip": 4, "sum above 15 per zip": 3}
    assert notes.result.count() == len([row for row in LISTINGS if row[1]])


def test_contradictory_subscribers_are_set_apart(spark, samples, tmp_path):
    # Made up for the test: one id with two plans, one with two names, one repeated as it is.
    subs = spark.createDataFrame([(1, ("Ada", 1)), (1, (" ada", 2)), (2, ("Bo", 3)), (2, ("Bob", 9)), (3, ("Cy", 1)), (3, ("Cy", 1))],
                                 subscribers.subscribers(spark, samples).schema)
    found = subscribers.run_subscriber_profiles(subs, subscribers.locations(spark, samples), str(tmp_path / "review"))
    assert sorted(map(tuple, found.profiles.collect())) == [
        (1, "ADA", None, True, 0), (2, None, 3, True, 0), (3, "CY", 1, False, 0)]
    assert sorted((r.subscriber_id, r.tarif.name) for r in found.to_review.collect()) == [
        (1, " ada"), (1, "Ada"), (2, "Bo"), (2, "Bob")]
