"""Small documents made up for the tests, with the awkward rows every operator meets."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, score string, shard string"


def sentence(seed: int, n: int = 40, letters: str = "abcdefghij") -> str:
    """``n`` invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 9))) for _ in range(n))


def awkward_docs(spark):
    """Nulls in every column, empty, very long, equal and repeated rows, and columns
    that have the names of results."""
    copy = sentence(1)
    rows = [
        (1, copy, "x", "a", "s", "t"), (2, copy, "x", "a", None, None), (3, None, "x", None, None, None),
        (4, "", None, "b", None, None), (5, "12 !?", "y", "b", None, None), (6, copy, "x", "a", "s", "t"),
        (6, copy, "x", "a", "s", "t"), (None, sentence(2), "y", "b", None, None),
        (7, sentence(3, 60_000), "y", None, None, None), (8, "w", "x", "c", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
