"""Place names that differ by a typing slip, grouped to clean the place list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from callgrid.operators.components import components
from callgrid.plans.subscribers import locations
from callgrid.session import staged


def one_edit_links(names: DataFrame, name: str = "name") -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct names one edit apart, and no others.

    Every name is looked up without each of its characters.  Names that become equal when
    the same place is left out differ by one replaced character; each is linked with the
    first of them.  What is left may also be a name itself: then one character was inserted.
    So there are as many links as characters at most, not a link for each pair.
    """
    without = names.select(F.col(name).alias("a"), F.explode(F.sequence(F.lit(1), F.char_length(name))).alias("place")) \
        .select("a", "place", F.concat(F.substr("a", F.lit(1), F.col("place") - 1),
                                       F.substr("a", F.col("place") + 1)).alias("b"))
    first = without.groupBy("place", "b").agg(F.min("a").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    replaced = without.join(first, ["place", "b"]).select("a", F.col("first").alias("b"))
    inserted = without.select("a", "b").join(names.select(F.col(name).alias("b")), "b", "left_semi").select("a", "b")
    return replaced.unionByName(inserted).where("a != b").distinct()


def group_variants(places: DataFrame, column: str = "location") -> DataFrame:
    """Each distinct name with its rows, the most common name of its group, and the group's size.

    Names are compared in capitals without surrounding spaces; null and empty ones are left
    out.  A group holds all names that single edits lead to, one after the other.
    """
    names = staged(places.select(F.upper(F.trim(column)).alias("name")).where("name != ''")
                   .groupBy("name").agg(F.count(F.lit(1)).alias("n_rows")), "place-names")
    linked = components(one_edit_links(names))
    grouped = staged(names.join(linked.withColumnRenamed("node", "name"), "name", "left")
                     .select("name", "n_rows", F.coalesce("component", "name").alias("component")), "place-groups")
    groups = grouped.groupBy("component").agg(
        F.min(F.struct((-F.col("n_rows")).alias("order"), "name"))["name"].alias("group_name"),
        F.count(F.lit(1)).alias("group_size"))
    return grouped.join(groups, "component").select("name", "n_rows", "group_name", "group_size")


def place_name_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Place names of the subscribers' locations, grouped with their misspellings."""
    return group_variants(locations(spark, table_dir))
