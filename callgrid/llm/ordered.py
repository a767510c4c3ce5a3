"""Walking through a whole table in order, many stretches at a time.

A row's neighbours in the order are needed next to it, but no task may hold the
whole table.  The order is cut into blocks at keys from a small sample; rows at
the edge of a block are also sent to the block beside it.  What a row's
neighbours are does not depend on the cuts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, IntegerType

from callgrid.llm.staging import shuffle_partitions

SAMPLE_PER_BLOCK = 50


@dataclass(frozen=True)
class Blocks:
    """Where blocks begin, and the first and last key of every block with rows."""

    cuts: list[tuple]
    numbers: list[int]
    first: list[tuple]
    last: list[tuple]

    def places(self, key: tuple) -> list[int]:
        """The key's own block, and the blocks beside it that need the row as well."""
        own = bisect_right(self.cuts, key)
        at = bisect_right(self.numbers, own) - 1
        before = [self.numbers[at - 1]] if at and key == self.first[at] else []
        after = [self.numbers[at + 1]] if at + 1 < len(self.numbers) and key == self.last[at] else []
        return [own, *before, *after]

    def with_end(self, key: tuple) -> Blocks:
        """The same blocks, with a further last key in the last of them."""
        return replace(self, last=[*self.last[:-1], key])


def plan_blocks(keys: DataFrame) -> Blocks:
    """Blocks for a table whose order is that of the columns of ``keys`` (no nulls).

    The driver gets a sample of ``SAMPLE_PER_BLOCK`` keys for each shuffle
    partition, and two keys of every block.
    """
    n_blocks, columns = shuffle_partitions(keys), keys.columns
    every = max(1, keys.count() // (n_blocks * SAMPLE_PER_BLOCK))
    sample = sorted(tuple(r) for r in keys.where(
        F.pmod(F.xxhash64(*columns), F.lit(every)) == 0).distinct().collect())
    cuts = [sample[len(sample) * i // n_blocks] for i in range(1, n_blocks)] if sample else []
    cuts = sorted(set(cuts))

    def ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, list] = {}
        for batch in batches:
            for key in batch.itertuples(index=False, name=None):
                block = bisect_right(cuts, key)
                low, high = found.get(block, (key, key))
                found[block] = (min(low, key), max(high, key))
        for block, pair in found.items():
            yield pd.DataFrame([(block, *key) for key in pair], columns=["block_number", *columns])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys.schema.fields)
    key = F.struct(*columns)
    edges = (keys.mapInPandas(ends, f"block_number int, {fields}").groupBy("block_number")
             .agg(F.min(key).alias("first"), F.max(key).alias("last")).orderBy("block_number")
             .collect())
    return Blocks(cuts, [e[0] for e in edges], [tuple(e[1]) for e in edges],
                  [tuple(e[2]) for e in edges])


def in_order(rows: DataFrame, keys: list[str], ties: list[str], blocks: Blocks) -> DataFrame:
    """``rows`` with ``block`` and ``own``, one block to a task and sorted in it.

    Rows with equal ``keys`` are sorted by ``ties``.  A row that another block needs
    beside its edge is there too, with ``own`` false.
    """
    @F.pandas_udf(ArrayType(IntegerType()))
    def places(*columns: pd.Series) -> pd.Series:
        return pd.Series([blocks.places(key) for key in zip(*columns)], dtype=object)

    spread = rows.select("*", F.posexplode(places(*keys)).alias("own", "block"))
    return (spread.withColumn("own", F.col("own") == 0)
            .repartitionById(len(blocks.cuts) + 1, F.col("block"))
            .sortWithinPartitions("block", *keys, *ties))


def with_neighbours(rows: Iterator) -> Iterator[tuple]:
    """Every row that a block owns, between the rows before and after it (or None).

    Rows have attributes ``block`` and ``own``.
    """
    before = row = None
    for after in rows:
        beside = row is not None and row.block == after.block
        if row is not None and row.own:
            yield before, row, after if beside else None
        before, row = row if beside else None, after
    if row is not None and row.own:
        yield before, row, None
