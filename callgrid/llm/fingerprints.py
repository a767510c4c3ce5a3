"""Similarity digests of a text's improbable features.

Text repeats its letters, so a window of bytes is the rarer the higher its
entropy.  Among neighbouring windows the rarest is the one to remember; windows
that win often enough are features.  They are put into a chain of Bloom filters,
a new one whenever the last is full.  Two digests are alike as far as the bits of
their filters overlap beyond chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from callgrid.llm.ordered import in_order, plan_blocks, with_neighbours
from callgrid.llm.words import mix

WINDOW = 16
# Windows that compete with each other: two to this power, fewer in short texts.
CONTEST_BITS = 5
FILTER_BITS, BITS_PER_FEATURE, FEATURES_PER_FILTER = 2048, 5, 160
PIECE = 1 << 20
# What a byte adds to the sum of n * log2(n) when it is the n-th of its kind in a
# window, in thousandths: whole numbers, so that equal windows are equally rare.
_COUNTS = np.arange(WINDOW + 1)
_STEPS = np.diff(np.round(1000 * _COUNTS * np.log2(np.maximum(_COUNTS, 1))), prepend=0).astype(np.int32)


def window_repetition(codes: np.ndarray) -> np.ndarray:
    """How far every window of ``WINDOW`` bytes falls short of the highest entropy.

    The value is ``WINDOW * 1000`` times the difference in bits.  From one window to
    the next only the counts of the byte that leaves and of the byte that enters
    change; both follow from the distances between equal bytes.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable").astype(np.int32)
    places = codes[order].astype(np.int32) * np.int32(n + WINDOW) + order
    ahead, behind = np.ones(n, np.int8), np.ones(n, np.int8)
    for further in range(1, WINDOW):
        near = places[further:] - places[:-further] < WINDOW
        if not near.any():
            break
        ahead[:-further] += near
        behind[further:] += near
    leaves, enters = np.empty(n, np.int32), np.empty(n, np.int32)
    leaves[order], enters[order] = _STEPS[ahead], _STEPS[behind]
    counts = np.bincount(codes[:WINDOW])
    change = enters[WINDOW:] - leaves[:n - WINDOW]
    first = sum(int(_STEPS[:c + 1].sum()) for c in counts[counts > 0])
    return first + np.concatenate(([0], np.cumsum(change, dtype=np.int32)))


def features(codes: np.ndarray) -> np.ndarray:
    """Hashes of the windows that are remembered, in text order."""
    if len(codes) <= WINDOW:
        codes = np.concatenate((codes, np.zeros(WINDOW - len(codes), np.uint8)))
        starts = np.zeros(1, np.int64)
    else:
        # The rarest window of a contest wins, of equally rare ones the first; to be
        # remembered it must win a quarter of the contests it takes part in.
        repetition = window_repetition(codes)
        best = (repetition.astype(np.int64) << 32) + np.arange(len(repetition))
        bits = min(CONTEST_BITS, (len(codes) // WINDOW).bit_length() - 1)
        for bit in range(bits):
            best = np.minimum(best[:-(1 << bit)], best[1 << bit:])
        last = np.append(np.flatnonzero(best[1:] != best[:-1]), len(best) - 1)
        wins = np.diff(last, prepend=-1)
        starts = best[last[wins >= min((1 << bits) // 4, wins.max())]] & 0xFFFFFFFF
    found = np.lib.stride_tricks.sliding_window_view(codes, WINDOW)[starts]
    hashes = np.zeros(len(starts), np.uint64)
    for part in np.ascontiguousarray(found).view(np.uint64).T:
        hashes = mix(hashes + part)
    return hashes


def digest(text: str | None) -> np.ndarray:
    """The chain of filters of a text, one row of bits each; none for an empty text."""
    codes = np.frombuffer((text or "").encode(), np.uint8)
    if not len(codes):
        return np.zeros((0, FILTER_BITS), bool)
    hashes = np.concatenate([features(codes[i:i + PIECE]) for i in range(0, len(codes), PIECE)])
    filters = np.zeros((-(-len(hashes) // FEATURES_PER_FILTER), FILTER_BITS), bool)
    which = np.arange(len(hashes)) // FEATURES_PER_FILTER
    for i in range(BITS_PER_FEATURE):
        filters[which, (hashes >> np.uint64(11 * i)) & np.uint64(FILTER_BITS - 1)] = True
    return filters


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """From 0 (nothing in common beyond chance) to 1 (the same features).

    Each filter of the shorter chain counts with the filter of the other chain
    that it overlaps most with.
    """
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    if len(left) > len(right):
        left, right = right, left
    total, sizes = 0.0, right.sum(axis=1)
    for bits in left:
        size = bits.sum()
        fewer = np.minimum(size, sizes)
        chance = size * sizes / FILTER_BITS
        common = right[:, bits].sum(axis=1)
        total += np.clip((common - chance) / np.maximum(fewer - chance, 1e-9), 0, 1).max()
    return float(total / len(left))


def encoded(filters: np.ndarray) -> str:
    return base64.b64encode(np.packbits(filters).tobytes()).decode()


def edited_text(text: str, other: str) -> str:
    """``text`` with its second half replaced by the start of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


class _Document:
    def __init__(self, row: tuple):
        self.block, self.own, self.id, self.text = row.block, row.own, row.id, row.text
        self.digest = digest(row.text)


def compare_with_edits(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprints of every document and of an edited copy of it.

    The edit replaces the text's second half by the start of the next document, in
    descending order of the ids; the first follows after the last.  Returns the
    key, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and how
    like the document's fingerprint is to the edited text's (``near_edited``) and to
    the next document's (``near_next``).  Null texts are empty, and their
    fingerprints too.  Rows without an id come last; rows with one id are ordered
    by their texts.
    """
    last = (1 << 63) - 1
    rows = docs.select(F.coalesce(-F.col(key).cast("long"), F.lit(last - 1)).alias("rank"),
                       F.col(key).cast("long").alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = plan_blocks(rows.select("rank"))
    if blocks.first:
        # The first document is also the one after the last.
        first = rows.where(F.col("rank") == blocks.first[0][0]).orderBy("text").limit(1)
        blocks = blocks.with_end((last,))
        rows = rows.unionByName(first.withColumn("rank", F.lit(last)))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents = (_Document(row) for batch in batches for row in batch.itertuples(index=False))
        found = []
        for _, doc, after in with_neighbours(documents):
            if after is None:  # the copy of the first document, at the end
                continue
            edited = edited_text(doc.text, after.text)
            edited_digest = digest(edited)
            found.append((
                doc.id, len(doc.text), hashlib.sha256(edited.encode()).hexdigest(),
                encoded(doc.digest), encoded(edited_digest),
                likeness(doc.digest, edited_digest), likeness(doc.digest, after.digest)))
            if len(found) == 1000:
                yield pd.DataFrame(found, columns=columns)
                found = []
        yield pd.DataFrame(found, columns=columns)

    columns = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
               "near_edited", "near_next"]
    compared = in_order(rows, ["rank"], ["text"], blocks).mapInPandas(
        compare, "id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")
    return compared.withColumnRenamed("id", key)
