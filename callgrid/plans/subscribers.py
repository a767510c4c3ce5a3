"""Subscribers, the places where they use their plan, and their joins.

``subscribers`` holds ``subscriber_id`` and a nested ``tarif`` record
(``name`` is the subscriber's name, ``tarif`` the plan code);
``subscriber_locations`` holds ``subscriber_id`` and ``location``.  Ids may
repeat on both sides and a few corporate ids own a large share of the
locations, so every join here is either skew-splittable at run time or
fed with pre-aggregated, one-row-per-key inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from callgrid.functions.tarifs import TARIF_NAMES, tarif_name
from callgrid.operators import joins, layout
from callgrid.operators.ranking import top_k
from callgrid.operators.shaping import conform, flatten_struct
from callgrid.plans.notes import Notes
from callgrid.session import fresh_dir
from callgrid.sources.tables import read_table

KEY = "subscriber_id"

# Default parameters of the filter reports: one corporate subscriber, and
# bounds inside the id range of the register.
DEFAULT_SUBSCRIBER = 6999999000002
DEFAULT_AT_LEAST = 7000500000000
DEFAULT_BELOW = 7000100000000
DEFAULT_NAME = "Dunach"


def subscribers(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "subscribers")


def locations(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "subscriber_locations")


def flat_subscribers(subs: DataFrame) -> DataFrame:
    """``subscriber_id, name, tarif`` with the nested plan record lifted out."""
    return flatten_struct(subs, "tarif", [("name", "name"), ("tarif", "tarif")], keep=[KEY])


PAIR_COLUMNS = [KEY, "name", "tarif", "location"]


# --- joins -----------------------------------------------------------------

def inner_pairs(subs: DataFrame, locs: DataFrame) -> DataFrame:
    """Every subscriber row paired with every location row of the same id."""
    return joins.join_on(flat_subscribers(subs), locs, KEY, "inner").select(PAIR_COLUMNS)


def subscriber_locations_inner(spark: SparkSession, table_dir: str) -> DataFrame:
    """m subscriber rows and n location rows of one id give m x n rows."""
    return inner_pairs(subscribers(spark, table_dir), locations(spark, table_dir))


def subscriber_locations_right(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every location row, with subscriber fields where a subscriber exists.

    The location side is the preserved side of a right outer join, which
    adaptive execution may split when one id holds many locations.
    """
    subs = flat_subscribers(subscribers(spark, table_dir))
    return joins.join_on(subs, locations(spark, table_dir), KEY, "right").select(PAIR_COLUMNS)


def subscriber_locations_left(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every subscriber row, with its locations or a null location."""
    subs = flat_subscribers(subscribers(spark, table_dir))
    return joins.keep_all_left(subs, locations(spark, table_dir), KEY).select(PAIR_COLUMNS)


def subscribers_without_location(subs: DataFrame, locs: DataFrame) -> DataFrame:
    """Subscriber rows whose id has no location row, plan record flattened."""
    return joins.unmatched(flat_subscribers(subs), locs, KEY).select(KEY, "name", "tarif")


def locations_without_subscriber(spark: SparkSession, table_dir: str) -> DataFrame:
    """Location rows whose id matches no subscriber; null ids included."""
    return joins.unmatched(locations(spark, table_dir), subscribers(spark, table_dir), KEY)


def pairs_per_tarif(subs: DataFrame, locs: DataFrame) -> DataFrame:
    """Inner-join pairs per plan code, without building the pairs.

    Both sides are first reduced to one row per id (and plan code), so the
    join sees no hot key and the result is the sum of m x n per code.
    """
    per_id = (locs.where(F.col(KEY).isNotNull()).groupBy(KEY)
              .agg(F.count(F.lit(1)).alias("n_locations")))
    codes = (subs.groupBy(KEY, F.col("tarif.tarif").alias("tarif_code"))
             .agg(F.count(F.lit(1)).alias("n_rows")))
    pairs = codes.join(per_id, KEY, "inner")
    counted = pairs.groupBy("tarif_code").agg(
        F.sum(F.col("n_rows") * F.col("n_locations")).cast("bigint").alias("n_pairs"))
    return counted.select("tarif_code", tarif_name("tarif_code").alias("tarif_name"), "n_pairs")


def locations_per_tarif(spark: SparkSession, table_dir: str) -> DataFrame:
    """Matched subscriber-location pairs per plan code."""
    return pairs_per_tarif(subscribers(spark, table_dir), locations(spark, table_dir))


# --- counts and rankings ---------------------------------------------------

def count_subscribers_and_locations(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row with the row counts of both tables, from a single aggregate."""
    subs = subscribers(spark, table_dir).select(F.lit(1).alias("s"), F.lit(0).alias("l"))
    locs = locations(spark, table_dir).select(F.lit(0).alias("s"), F.lit(1).alias("l"))
    both = subs.unionByName(locs)
    return both.agg(F.sum("s").cast("bigint").alias("n_subscribers"),
                    F.sum("l").cast("bigint").alias("n_locations")).select(
        F.coalesce("n_subscribers", F.lit(0).cast("bigint")).alias("n_subscribers"),
        F.coalesce("n_locations", F.lit(0).cast("bigint")).alias("n_locations"))


def locations_per_subscriber(spark: SparkSession, table_dir: str) -> DataFrame:
    """Location rows per subscriber id; null ids form one group."""
    return (locations(spark, table_dir).groupBy(KEY)
            .agg(F.count(F.lit(1)).alias("n_locations")))


def subscribers_per_tarif(spark: SparkSession, table_dir: str) -> DataFrame:
    """Subscriber rows per plan code with the plan's name."""
    counts = (subscribers(spark, table_dir).groupBy(F.col("tarif.tarif").alias("tarif_code"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    return counts.select("tarif_code", tarif_name("tarif_code").alias("tarif_name"), "n_rows")


def top_subscribers_by_locations(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` subscriber ids with the most location rows, ties by smaller id."""
    counts = (locations(spark, table_dir).where(F.col(KEY).isNotNull()).groupBy(KEY)
              .agg(F.count(F.lit(1)).alias("n_locations")))
    return top_k(counts, k, F.col("n_locations").desc(), F.col(KEY).asc())


def top_locations(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent place names, compared exactly; ties in code-point order."""
    counts = (locations(spark, table_dir).where(F.col("location").isNotNull())
              .groupBy("location").agg(F.count(F.lit(1)).alias("n_rows")))
    return top_k(counts, k, F.col("n_rows").desc(), F.col("location").asc())


def approx_distinct_locations(spark: SparkSession, table_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null place names (HyperLogLog++)."""
    return locations(spark, table_dir).agg(
        F.approx_count_distinct("location", rsd).cast("double").alias("n_distinct_est"))


# --- filters and reshaping -------------------------------------------------

def conform_locations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Location rows as typed records: ``my_id`` (64-bit) and ``my_desc``."""
    return conform(locations(spark, table_dir),
                   [(KEY, "my_id", "bigint"), ("location", "my_desc", "string")])


def locations_for_subscriber(spark: SparkSession, table_dir: str,
                             subscriber_id: int = DEFAULT_SUBSCRIBER) -> DataFrame:
    """All location rows of one subscriber, by a SQL equality predicate."""
    return locations(spark, table_dir).where(f"{KEY} = {int(subscriber_id)}")


def locations_at_least(spark: SparkSession, table_dir: str,
                       bound: int = DEFAULT_AT_LEAST) -> DataFrame:
    """Location rows with ``subscriber_id >= bound``; null ids drop out."""
    return locations(spark, table_dir).where(F.col(KEY) >= F.lit(int(bound)))


def subscribers_below(spark: SparkSession, table_dir: str, bound: int = DEFAULT_BELOW) -> DataFrame:
    """Subscriber rows with ``subscriber_id < bound``, plan record kept."""
    subs = subscribers(spark, table_dir)
    return subs.where(subs[KEY] < F.lit(int(bound)))


def subscribers_named(spark: SparkSession, table_dir: str, name: str = DEFAULT_NAME) -> DataFrame:
    """Subscriber rows whose nested name equals ``name`` exactly."""
    return subscribers(spark, table_dir).where(F.col("tarif.name") == F.lit(name))


# --- layouts -----------------------------------------------------------------

def partition_locations_by_range(spark: SparkSession, table_dir: str, n: int = 3) -> DataFrame:
    """Location rows in ``n`` cached partitions of ordered, disjoint id ranges."""
    return layout.cached(layout.by_range(locations(spark, table_dir), KEY, n))


def partition_locations_by_hash(spark: SparkSession, table_dir: str, n: int = 3) -> DataFrame:
    """Location rows in ``n`` cached partitions by a hash of the id."""
    return layout.cached(layout.by_hash(locations(spark, table_dir), KEY, n))


def upper_locations(df: DataFrame) -> DataFrame:
    """Upper-case place names; a projection, so rows stay in their partitions."""
    return df.select(KEY, F.upper("location").alias("location_upper"))


def run_location_partition_notes(locs: DataFrame, n: int = 3) -> Notes:
    """Range and hash layouts of the locations, both cached, with upper-cased names.

    Both are described partition by partition (rows, key range, keys).  The result is the
    hash layout with names upper-cased, which keeps the layout because it changes values
    only.  ``release`` gives up both cached layouts.
    """
    ranged, hashed = (layout.cached(f(locs, KEY, n)) for f in (layout.by_range, layout.by_hash))
    notes = Notes(result=upper_locations(hashed), cached=[ranged, hashed])
    for name, table in (("range", ranged), ("hash", hashed)):
        notes.add(f"{name} partitions", layout.partition_summary(table, KEY).orderBy("partition"))
    notes.add("range layout, upper-cased", upper_locations(ranged))
    return notes


def location_partition_notes(spark: SparkSession, table_dir: str, n: int = 3) -> DataFrame:
    """Locations in ``n`` hash partitions with upper-cased names, after both layouts were described."""
    notes = run_location_partition_notes(locations(spark, table_dir), n)
    notes.release()
    return notes.result


# --- whole jobs --------------------------------------------------------------

def run_tarif_join_notes(subs: DataFrame, locs: DataFrame) -> Notes:
    """Count both tables, join them every way, return subscribers without location.

    The joins are counted, not collected.
    """
    notes, flat = Notes(result=subscribers_without_location(subs, locs)), flat_subscribers(subs)
    notes.add("subscribers", subs.count())
    notes.add("locations", locs.count())
    notes.add("locations join subscribers", joins.join_on(locs, flat, KEY).count())
    notes.add("subscribers join locations", joins.join_on(flat, locs, KEY).count())
    notes.add("subscribers right outer join locations", joins.join_on(flat, locs, KEY, "right").count())
    notes.add("subscribers left outer join locations", joins.keep_all_left(flat, locs, KEY).count())
    notes.add("locations left outer join subscribers", joins.keep_all_left(locs, flat, KEY).count())
    return notes


def tarif_join_notes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Subscribers who use their plan nowhere, after the full join walk-through."""
    return run_tarif_join_notes(subscribers(spark, table_dir), locations(spark, table_dir)).result


@dataclass
class SubscriberProfiles:
    """One row per subscriber, and the register's rows that contradict each other."""

    profiles: DataFrame
    to_review: DataFrame


def run_subscriber_profiles(subs: DataFrame, locs: DataFrame, review_path: str) -> SubscriberProfiles:
    """Merge repeated register rows, count each subscriber's places, write contradictions apart.

    Names and places are compared in capitals without surrounding spaces.  A name or plan
    code is given if a subscriber's rows agree on it.  Smallest and largest value show
    whether they do, so no task gathers the rows of one id.
    """
    def cleaned(text):
        return F.nullif(F.upper(F.trim(text)), F.lit(""))

    values = subs.select(KEY, cleaned("tarif.name").alias("name"),
                         F.when(F.col("tarif.tarif").isin(*TARIF_NAMES), F.col("tarif.tarif")).alias("code"))
    ends = values.groupBy(KEY).agg(*(f(c).alias(f"{f.__name__}_{c}") for c in ("name", "code") for f in (F.min, F.max)))
    two_names, two_codes = (F.coalesce(F.col(f"min_{c}") != F.col(f"max_{c}"), F.lit(False)) for c in ("name", "code"))
    merged = ends.select(KEY, F.when(~two_names, F.col("min_name")).alias("name"),
                         F.when(~two_codes, F.col("min_code")).alias("tarif_code"),
                         (two_names | two_codes).alias("is_contradictory"))
    places = (locs.select(KEY, cleaned("location").alias("place")).where("place IS NOT NULL").distinct()
              .groupBy(KEY).agg(F.count(F.lit(1)).alias("n_places")))
    profiles = merged.join(places, KEY, "left").withColumn("n_places", F.coalesce("n_places", F.lit(0)))
    subs.join(merged.where("is_contradictory").select(KEY), KEY, "left_semi").write.parquet(review_path)
    return SubscriberProfiles(profiles, subs.sparkSession.read.parquet(review_path))


def subscriber_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Name, plan code and number of places of each subscriber, and whether the register contradicts itself."""
    return run_subscriber_profiles(subscribers(spark, table_dir), locations(spark, table_dir),
                                   fresh_dir(spark, "subscribers-to-review")).profiles
