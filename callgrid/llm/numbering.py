"""Row numbers over a whole table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from callgrid.llm.staging import shuffle_partitions, staged


def numbered(table: DataFrame, order: list[str], name: str) -> DataFrame:
    """``table`` with its rows numbered from 0 in the ``order`` of some columns.

    Ranges of the order are sorted side by side; the numbers of rows in the
    ranges before give each range its first number.  Rows that are equal in
    ``order`` are numbered as they come, and may be split between ranges, so a
    frequent value does not gather in one task.
    """
    position, part, first = f"{name}_position", f"{name}_part", f"{name}_first"
    spread = table.withColumn(position, F.monotonically_increasing_id())
    ranges = spread.repartitionByRange(shuffle_partitions(table), *order, position)
    placed = staged(ranges.sortWithinPartitions(*order, position)
                    .withColumn(position, F.monotonically_increasing_id())
                    .withColumn(part, F.shiftright(position, 33)), "numbered")
    # One row per range, however many rows there are.
    starts = placed.groupBy(part).agg(F.count(F.lit(1)).alias(first)).withColumn(
        first, F.sum(first).over(Window.orderBy(part)) - F.col(first))
    number = F.col(first) + F.col(position).bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(starts), part).withColumn(name, number)
            .drop(position, part, first))
