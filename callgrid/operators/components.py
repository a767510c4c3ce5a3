"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from callgrid.session import staged


def _nearest(links: DataFrame) -> DataFrame:
    """Links joined with the smallest neighbour (``low``) of their ``a``.

    Dealt out once by ``a``, for both the minima and the join.
    """
    links = links.repartition("a")
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low, "a")


def _each(rows: DataFrame, *links: Column) -> DataFrame:
    """All the ``links`` (structs of ``a`` and ``b``) of every row, those that are null left out."""
    return rows.select(F.inline(F.filter(F.array(*links), lambda link: link.isNotNull())))


def _link(a: str, b: str) -> Column:
    return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))


def components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """The smallest node reachable from every node, as (``node``, ``component``).

    ``links`` has non-null columns ``a`` and ``b``, in any order and with
    repeats.  Every round ties each node's larger neighbours, then its smaller
    ones, to the smallest node it knows, until every node hangs directly on the
    smallest of its component.  Rounds grow with the logarithm of the longest
    path.  No round gathers a node's neighbours in one place: only minima are.
    """
    links = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    for _ in range(max_rounds):
        both = _each(links, _link("a", "b"), _link("b", "a"))
        larger = _nearest(both).where("b > a").select(F.col("b").alias("a"), F.least("low", "a").alias("b"))
        near = _each(_nearest(larger), _link("a", "low"), F.when(F.col("b") != F.col("low"), _link("b", "low")))
        links = staged(near.distinct(), "links")
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast(
            "decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
