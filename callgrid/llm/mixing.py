"""Choosing documents so that sources meet their target weights.

Every source gets a budget of words.  The documents of a source are counted by
exact length, and the budget is fitted on these counts alone: whole passes over
the source first, then a subset-sum over the lengths.  Of larger budgets, an even
share of every length is taken before, which leaves the last words to the
subset-sum.  Which documents of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from callgrid.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS, BUCKET_BITS = 62, 10


def n_words(text: Column) -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def budgets(sources: DataFrame, share: float, passes: int) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with each one's ``target``.

    The sources share ``share`` times all words by weight.  No target exceeds
    ``passes`` times its source; what a source can't take goes to the others by
    weight.  Sources fill up in the order of ``limit / weight``, so the final
    words per unit of weight are found in one pass over them.
    """
    limit = F.col("source_size") * float(passes)
    order = Window.orderBy(F.col("fills_at"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    all_sources = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_sources) * float(share) \
        - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weights = F.sum("weight").over(all_sources) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    first_unfilled = F.min(F.when(F.col("level") <= F.col("fills_at"),
                                  F.struct(F.col("place"), F.col("level"))))
    return (sources.withColumn("fills_at", limit / F.col("weight"))
            .withColumn("level", left / weights).withColumn("place", F.row_number().over(order))
            .withColumn("level", first_unfilled.over(all_sources)["level"])
            .withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)))
            .drop("fills_at", "level", "place"))


def subset_sum(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many items of each length to take for the largest sum within ``budget``.

    A bounded knapsack over bit sets: bit ``s`` says that some choice sums to
    ``s``.  Items of one length are added in bundles of 1, 2, 4 ... of them.
    """
    mask, reach, steps = (1 << (budget + 1)) - 1, 1, []
    for i, (length, count) in enumerate(zip(lengths, counts)):
        count, bundle = min(count, budget // length) if length else 0, 1
        while count > 0 and not reach >> budget & 1:
            bundle = min(bundle, count)
            steps.append((i, bundle, reach))
            reach |= (reach << length * bundle) & mask
            count, bundle = count - bundle, bundle * 2
    at, taken = reach.bit_length() - 1, [0] * len(lengths)
    for i, bundle, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += bundle
            at -= lengths[i] * bundle
    return taken


def fit_budget(lengths: np.ndarray, counts: np.ndarray, target: float,
               last_words: int = 1 << 16) -> tuple[int, np.ndarray]:
    """Whole passes over all documents, and further documents to take per length.

    The subset-sum fits the ``last_words`` of the budget at least.  Before it, the longest
    documents are dealt with first: no more are left out than shorter ones can make up for.
    """
    total = int((lengths * counts).sum())
    if not total:
        return 0, np.zeros_like(counts)
    passes, budget = divmod(int(round(target)), total)
    extra, left, shorter = np.zeros_like(counts), max(0, budget - last_words), total
    for i in np.argsort(-lengths, kind="stable"):
        length, n = int(lengths[i]), int(counts[i])
        if length and left > 0:
            shorter -= length * n
            share, needed = n * budget // total, -((shorter - left) // length)
            extra[i] = min(max(share, needed), n, (left + last_words) // length)
            left -= length * int(extra[i])
    budget = min(budget, total) - int((lengths * extra).sum())
    # In a seeded order, so that the last words don't all come from short documents.
    order = np.random.default_rng(0).permutation(len(lengths))
    extra[order] += subset_sum(lengths[order].tolist(), (counts - extra)[order].tolist(), budget)
    return passes, extra


def _fit_source(histogram: pd.DataFrame) -> pd.DataFrame:
    histogram = histogram.sort_values("size")
    passes, extra = fit_budget(histogram["size"].to_numpy(), histogram["n"].to_numpy(),
                               histogram["target"].iloc[0])
    return histogram[["source", "size"]].assign(passes=passes, extra=extra)


def with_times_taken(docs: DataFrame, weigh, key: str = "doc_id", share: float = 1.5,
                     passes: int = 2, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``times`` (how often the mix takes a row).

    ``docs`` needs ``source`` and ``size`` (words).  ``weigh`` adds a positive
    ``weight`` to a table of one row per source.  Null is a source of its own.
    The words taken from a source fall short of its target by less than its
    smallest document left out, where a choice of documents allows it; nothing
    is taken more than ``passes`` times.  Rows with the same source, size and key
    are taken or left together.  An empty table stays empty.
    """
    draw = F.shiftright(F.xxhash64(F.lit(seed), key), 64 - HASH_BITS) + (1 << (HASH_BITS - 1))
    rows = docs.withColumn("draw", draw)
    bucket = F.shiftright("draw", HASH_BITS - BUCKET_BITS).alias("bucket")
    # Lengths in buckets of the draw: a length that very many documents share
    # is counted and ranked by many tasks.
    counts = staged(rows.groupBy("source", "size", bucket).agg(F.count(F.lit(1)).alias("n")),
                    "length-counts")
    lengths = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sources = budgets(weigh(lengths.groupBy("source").agg(
        F.sum(F.col("size") * F.col("n")).alias("source_size"))), share, passes)
    sources = staged(sources, "source-budgets")
    same_source = F.col("a.source").eqNullSafe(F.col("b.source"))
    fitted = (lengths.alias("a").join(sources.alias("b"), same_source)
              .select("a.source", "size", "n", "target").groupBy("source")
              .applyInPandas(_fit_source, "source string, size long, passes int, extra long"))
    # The bucket in which the last document of each length lies.
    same_length = same_source & (F.col("a.size") == F.col("b.size"))
    upto = Window.partitionBy("source", "size").orderBy("bucket")
    choice = staged(
        counts.alias("a").join(fitted.alias("b"), same_length)
        .select("a.source", "a.size", "bucket", "n", "passes", "extra")
        .withColumn("left", F.col("extra") - F.sum("n").over(upto) + F.col("n"))
        .groupBy("source", "size", "passes")
        .agg(F.max(F.when(F.col("left") > 0, F.struct("bucket", "left"))).alias("last")), "choices")
    in_last = Window.partitionBy("source", "size").orderBy("draw")
    cuts = (rows.select("source", "size", "draw", bucket).alias("a")
            .join(choice.where("last is not null").alias("b"),
                  same_length & (F.col("bucket") == F.col("last.bucket")))
            .select("a.source", "a.size", "draw", "last.left")
            .withColumn("rank", F.row_number().over(in_last)).where("rank = left")
            .select("source", "size", F.col("draw").alias("cut")))
    plan = (choice.alias("a").join(cuts.alias("b"), same_length, "left")
            .select("a.source", "a.size", "passes", F.coalesce("cut", F.lit(-1)).alias("cut")))
    plan = (plan.alias("a").join(sources.alias("b"), same_source)
            .select("a.*", "source_size", "target"))
    times = F.col("passes") + (F.col("draw") <= F.col("cut")).cast("int")
    return (rows.alias("a").join(staged(plan, "mix-plan").alias("b"), same_length)
            .select(*(F.col(f"a.`{c}`") for c in docs.columns), "source_size", "target",
                    times.alias("times")))


def ranked_weights(sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """Weights that repeat over the sources in code-point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    return sources.withColumn("weight", weight)
