"""Single-key equi-joins with bag semantics.

m rows on one side and n rows on the other with one key give m x n rows;
null keys never match.  Join strategy is left to the planner: a side whose
measured size is under the broadcast threshold is broadcast, otherwise both
sides are shuffled on the key, and adaptive execution splits skewed
partitions at run time.  Adaptive execution can split only a side whose
rows need no partner to survive, so the outer joins here are arranged with
the larger, skew-prone side in a position where it may be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def join_on(a: DataFrame, b: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``a`` joined to ``b`` on column ``key``; the key appears once, first."""
    return a.join(b, on=key, how=how)


def unmatched(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Rows of ``a`` whose ``key`` equals no non-null key of ``b``.

    Rows of ``a`` with a null key never match and so are kept.  Only the
    distinct keys of ``b`` take part, aggregated before the shuffle, so a key
    repeated millions of times in ``b`` costs one row per task.
    """
    keys = b.select(key).where(F.col(key).isNotNull()).distinct()
    return a.join(keys, on=key, how="left_anti")


def keep_all_left(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Left outer join of ``a`` and ``b``, safe when ``b`` holds hot keys.

    Written as the inner pairs plus the rows of ``a`` without a partner.  In a
    plain left outer join only the left side may be split by adaptive
    execution, so a key holding a large share of ``b`` would land in one
    task; in the inner join either side may be split, and the unmatched part
    only needs the distinct keys of ``b``.  Columns of ``b`` are null for the
    unmatched rows.
    """
    pairs = a.join(b, on=key, how="inner")
    alone = unmatched(a, b, key)
    for name, dtype in b.dtypes:
        if name != key:
            alone = alone.withColumn(name, F.lit(None).cast(dtype))
    return pairs.unionByName(alone.select(pairs.columns))
