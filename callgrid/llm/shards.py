"""Reproducible shuffle of a corpus into shards and slots.

Rows are numbered in the order of their key, and a keyed permutation of these
numbers gives every row its place in the shuffled corpus.  The place modulo the
number of shards is the shard, and the quotient the slot in it.  All three follow
from the row number alone, without looking at other rows.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, functions as F

from callgrid.llm.numbering import numbered

TURNS = 6
# A number leaves the range with a chance of about one in the root of its size,
# so a walk back of more steps than this does not happen.
LONGEST_WALK = 64


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """Where a Feistel permutation of ``0 .. n - 1`` sends ``number``.

    The number is split into quotient and remainder, which take turns in
    shifting each other by a keyed hash.  Together they range over slightly more
    than ``n`` numbers; one that lands outside is permuted again until it is
    inside (cycle walking), which keeps the map one to one.
    """
    base = isqrt(max(0, n - 1)) + 1
    quotients = -(-n // base) or 1

    def shifted(value: Column, by: Column, turn: int, size: int) -> Column:
        return F.pmod(value + F.pmod(F.xxhash64(by, F.lit(seed), F.lit(turn)), F.lit(size)),
                      F.lit(size))

    def step(value: Column) -> Column:
        low = F.pmod(value, F.lit(base))
        high = ((value - low) / base).cast("long")
        for turn in range(0, TURNS, 2):
            low = shifted(low, high, turn, base)
            high = shifted(high, low, turn + 1, quotients)
        return high * base + low

    first = step(number)
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(LONGEST_WALK)), first,
                       lambda at, _: F.when(at < n, at).otherwise(step(at)))
    return F.when(first < n, first).otherwise(walk)


def assign_shards(docs: DataFrame, n_shards: int, order: tuple[str, ...] = ("doc_id",),
                  seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (from 0 to ``n_shards - 1``) and ``slot`` (from 0, no gaps).

    The numbers of rows in any two shards differ by one at most.  The result
    depends on the rows, ``n_shards`` and ``seed`` alone; rows with equal
    ``order`` columns, nulls included, may trade places.  Existing columns named
    ``shard`` and ``slot`` are replaced.
    """
    rows = numbered(docs.drop("shard", "slot"), list(order), "row_to_shard")
    n = rows.count()
    place = permuted(F.col("row_to_shard"), n, seed)
    return (rows.withColumn("row_to_shard", place)
            .withColumn("shard", F.pmod("row_to_shard", F.lit(n_shards)).cast("int"))
            .withColumn("slot", ((F.col("row_to_shard") - F.col("shard")) / n_shards).cast("long"))
            .drop("row_to_shard"))
