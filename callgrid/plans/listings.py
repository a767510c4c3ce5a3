"""Rental listings per postal code, and the per-code price index.

``listings`` has ``street``, ``zip`` and ``price`` (an int, hundreds per
month); ``zip_index`` has one ``price_index`` per ``zip``.  One code holds a
large share of the listings; every aggregate below combines partially in
each task, so that code costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from callgrid.operators import aggregates, joins
from callgrid.plans import subscribers as subs
from callgrid.plans.notes import Notes
from callgrid.sources.tables import read_table

# Price threshold of the above-15 reports.
THRESHOLD = 15


def listings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "listings")


def zip_index(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "zip_index")


def max_price_by_zip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Highest non-null price per zip; null zips form one group."""
    return listings(spark, table_dir).groupBy("zip").agg(F.max("price").alias("max_price"))


def avg_price_by_zip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean of the non-null prices per zip, as a double."""
    return listings(spark, table_dir).groupBy("zip").agg(F.avg("price").alias("avg_price"))


def sum_price_above_15_by_zip(spark: SparkSession, table_dir: str,
                              threshold: int = THRESHOLD) -> DataFrame:
    """Sum of prices strictly above the threshold per zip, in zip order (nulls first)."""
    return aggregates.sum_above(listings(spark, table_dir), "zip", "price", threshold)


def count_price_above_15_by_zip(spark: SparkSession, table_dir: str,
                                threshold: int = THRESHOLD) -> DataFrame:
    """Listings priced strictly above the threshold per zip, in zip order."""
    return aggregates.count_above(listings(spark, table_dir), "zip", "price", threshold)


def zips_without_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Index rows whose zip no listing uses."""
    return joins.unmatched(zip_index(spark, table_dir), listings(spark, table_dir), "zip")


def listings_above_15_with_index(spark: SparkSession, table_dir: str,
                                 threshold: int = THRESHOLD) -> DataFrame:
    """Per zip present in both: the above-threshold sum next to the price index.

    The listings are aggregated to one row per zip before the join.
    """
    sums = (listings(spark, table_dir).where(F.col("price") > threshold)
            .groupBy("zip").agg(F.sum("price").alias("sum_price")))
    return joins.join_on(sums, zip_index(spark, table_dir), "zip").select(
        "zip", "sum_price", "price_index")


def price_summary_by_zip(spark: SparkSession, table_dir: str,
                         threshold: int = THRESHOLD) -> DataFrame:
    """Per zip: listings, highest and mean price, above-threshold sum and count."""
    above = F.col("price") > threshold
    return listings(spark, table_dir).groupBy("zip").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.sum(F.when(above, F.col("price"))).alias("sum_above"),
        F.count_if(above).cast("bigint").alias("n_above"),
    )


def listings_with_index(lst: DataFrame, index: DataFrame) -> DataFrame:
    """Listings joined to the index on zip: ``zip, street, price, price_index``.

    The index is one row per code; the planner broadcasts it when its measured
    size is under the broadcast threshold and shuffles both sides otherwise.
    """
    return joins.join_on(lst, index, "zip").select("zip", "street", "price", "price_index")


def run_dataframe_notes(spark: SparkSession, table_dir: str) -> Notes:
    """Previews of filters and aggregates over subscribers, locations and listings.

    The result has the listings joined to the zip index.
    """
    notes = Notes(result=listings_with_index(listings(spark, table_dir), zip_index(spark, table_dir)))
    for name, query in {
        "subscribers": subs.subscribers,
        "locations of one id": subs.locations_for_subscriber,
        "locations at or above a bound": subs.locations_at_least,
        "subscribers below a bound": subs.subscribers_below,
        "subscribers with one name": subs.subscribers_named,
        "locations per id": subs.locations_per_subscriber,
        "highest price per zip": max_price_by_zip,
        "mean price per zip": avg_price_by_zip,
        "sum above 15 per zip": sum_price_above_15_by_zip,
    }.items():
        notes.add(name, query(spark, table_dir))
    return notes


def dataframe_notes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Listings joined to the zip index, after a walk through filters and aggregates."""
    return run_dataframe_notes(spark, table_dir).result


def listing_price_ranks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each priced listing with how many of its zip are cheaper, and how many there are.

    Listings are counted per zip and price first, so no task sorts all listings of a zip.
    """
    rows = read_table(spark, table_dir, "listings").where("zip IS NOT NULL AND price IS NOT NULL")
    counts = rows.groupBy("zip", "price").agg(F.count(F.lit(1)).alias("n"))
    of_zip = Window.partitionBy("zip")
    ranks = counts.select("zip", "price", (F.sum("n").over(of_zip.orderBy("price")) - F.col("n")).alias("n_cheaper"),
                          F.sum("n").over(of_zip).alias("n_listings"))
    return rows.join(ranks, ["zip", "price"]).select("street", "zip", "price", "n_cheaper", "n_listings")
