"""Grouped and global aggregates.

All of them aggregate partially inside each task before the shuffle, so a
hot key costs one row per task rather than one row per input row.  The only
exception is ``collect_by``, which gathers whole groups; use it when the
members themselves are the answer, never as a step toward a count or sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row with the row count."""
    return df.agg(F.count(F.lit(1)).alias(name))


def total(df: DataFrame, value: str, name: str = "total") -> DataFrame:
    """Sum of the non-null values of ``value``, starting from zero.

    An empty or all-null input gives 0.0, never null.
    """
    return df.agg(F.coalesce(F.sum(value).cast("double"), F.lit(0.0)).alias(name))


def count_by(df: DataFrame, *keys: str | Column, name: str = "n") -> DataFrame:
    """Rows per key value; null keys form a group of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_above(df: DataFrame, key: str, value: str, threshold=15,
              name: str = "sum_price") -> DataFrame:
    """Sum of ``value`` strictly above ``threshold`` per ``key``, in key order.

    The filter runs first, so a key with no such value has no row; null keys
    are a group of their own and sort first.
    """
    kept = df.where(F.col(value) > threshold)
    return (kept.groupBy(key).agg(F.sum(value).alias(name))
            .orderBy(F.col(key).asc_nulls_first()))


def count_above(df: DataFrame, key: str, value: str, threshold=15,
                name: str = "n_above") -> DataFrame:
    """Rows with ``value`` strictly above ``threshold`` per ``key``, in key order."""
    kept = df.where(F.col(value) > threshold)
    return (kept.groupBy(key).agg(F.count(value).alias(name))
            .orderBy(F.col(key).asc_nulls_first()))


def collect_by(df: DataFrame, key: str, value: str | Column, name: str = "values",
               count_name: str | None = None) -> DataFrame:
    """Gather every ``value`` of each ``key`` into a sorted array (nulls first).

    Duplicates stay.  The whole group is held in one task, so keep this for
    bounded groups; ``value_counts_by`` is the compact form for large ones.
    """
    value = F.col(value) if isinstance(value, str) else value
    out = df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))
    if count_name:
        out = out.withColumn(count_name, F.size(name).cast("bigint"))
    return out


def value_counts_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """How often each value occurs per key: ``key, value, n``.

    The compact form of ``collect_by``: it shuffles one row per task, key and
    distinct value, however many rows a key holds.
    """
    return df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))


def expand_value_counts(counts: DataFrame, key: str, value: str, name: str = "values",
                        count_name: str = "n_values") -> DataFrame:
    """Rebuild the sorted arrays of ``collect_by`` from ``value_counts_by``.

    Only the (value, count) pairs of a key are gathered; the repeated array is
    built at the end, as a projection.  Nulls sort first.
    """
    pairs = counts.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("n").alias("n"))))
        .alias("pairs"))
    values = F.flatten(F.transform("pairs", lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return pairs.select(
        key,
        F.aggregate("pairs", F.lit(0).cast("bigint"), lambda acc, p: acc + p["n"]).alias(count_name),
        values.alias(name),
    )
