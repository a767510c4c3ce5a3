"""Reshaping: renames with widening, keyed records, value mapping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def conform(df: DataFrame, fields: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Select ``(source column, new name, type)`` triples, casting each.

    Widening casts (int to bigint) never fail; nulls stay null and no row is
    added or dropped.
    """
    return df.select(*[F.col(src).cast(dtype).alias(name) for src, name, dtype in fields])


def key_by(df: DataFrame, key: str, fields: Sequence[str], name: str) -> DataFrame:
    """Pair ``key`` with a nested record of ``fields`` called ``name``.

    The record itself is never null; null fields stay null inside it.
    """
    return df.select(F.col(key), F.struct(*[F.col(f) for f in fields]).alias(name))


def map_values(df: DataFrame, key: str, value: Column, name: str = "value") -> DataFrame:
    """Replace each row's value by ``value`` (an expression over the row), keeping the key."""
    return df.select(F.col(key), value.alias(name))


def flatten_struct(df: DataFrame, struct_col: str, fields: Sequence[tuple[str, str]],
                   keep: Sequence[str] = ()) -> DataFrame:
    """Lift ``(field, new name)`` pairs out of a struct; null struct gives nulls."""
    return df.select(*keep, *[F.col(f"{struct_col}.{f}").alias(n) for f, n in fields])
