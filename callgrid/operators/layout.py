"""Physical layouts: range and hash partitioning, and caching."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F


def by_range(df: DataFrame, key: str, n: int = 3) -> DataFrame:
    """Spread rows over ``n`` partitions holding ordered, non-overlapping key ranges.

    Boundaries come from a sample of the keys; all rows of one key land in
    one partition.  Null keys go to the first partition.
    """
    return df.repartitionByRange(n, F.col(key).asc_nulls_first())


def by_hash(df: DataFrame, key: str, n: int = 3) -> DataFrame:
    """Spread rows over ``n`` partitions by a hash of ``key``.

    A later aggregation or join on ``key`` with ``n`` partitions reuses this
    layout without another shuffle, and value-only projections keep it.
    """
    return df.repartition(n, key)


def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Keep ``df`` so that several queries share one computation.

    Lazy: the first action fills the cache.  The caller unpersists.
    """
    return df.persist(level)


def partition_summary(df: DataFrame, key: str) -> DataFrame:
    """Per partition of ``df``: its id, rows, and smallest and largest key.

    A check of a layout; it reads every row but returns one row per partition.
    """
    return (df.groupBy(F.spark_partition_id().alias("partition"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min(key).alias("min_key"), F.max(key).alias("max_key"),
                 F.count_distinct(key).alias("n_keys")))


def spread(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Hash the rows on ``keys`` (best a unique key) over ``tasks`` tasks.

    For inputs that are stored in fewer splits than the work on their rows needs
    tasks, such as a file with a single row group.  Without ``tasks`` the input
    stays as it is; nothing about the input is looked at.
    """
    return df.repartition(tasks, *keys) if tasks else df


# Up to this many tasks, Spark's shuffle writes rows straight to files instead of sorting them in memory.
UNSORTED_TASKS = 200


def tasks_for(df: DataFrame, few_rows: int = 1 << 17, many_rows: int = 1 << 21) -> int:
    """How many tasks to deal the rows of ``df`` to, so that memory per task stays bounded.

    Each gets about ``few_rows``; once that takes more than ``UNSORTED_TASKS``, up to
    ``many_rows``.  Counts the rows, which a Parquet table answers from metadata.
    """
    n = df.count()
    return max(n // many_rows + 1, min(n // few_rows + 1, UNSORTED_TASKS))
