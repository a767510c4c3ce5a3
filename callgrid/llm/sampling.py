"""Which labelled rows models learn from, and how many there are."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def is_held_out(doc_id: str = "doc_id", folds: int = 3, fold: int = 1):
    """Whether a row belongs to the fold that models never learn from."""
    digest = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))
    return digest % folds == fold


def label_counts(labelled: DataFrame, label: str) -> dict:
    """Rows per label: one entry per class, however many rows there are."""
    rows = labelled.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    return dict(sorted((r[0], r[1]) for r in rows))
