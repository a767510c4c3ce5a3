"""The stored tables, one Parquet dataset each under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "call_lines", "subscribers", "subscriber_locations", "listings",
    "zip_index", "menu", "taco_order_lines", "people_json",
)


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``table_dir`` (column pruning and filter
    pushdown reach the Parquet scan)."""
    return spark.read.parquet(table_path(table_dir, name))
