"""Sorting, previews and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``.

    Plans as ``TakeOrderedAndProject``: every task keeps its own best ``k``
    rows and only those reach the final merge, so no full sort or shuffle of
    the input happens.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The best ``k`` rows of every group with a unique 1-based rank.

    ``order`` must be a total order within a group for ranks to be stable.
    Spark inserts a partial group limit before the shuffle, so each task
    forwards at most ``k`` rows per group however large a group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given, else any ``n``."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)
