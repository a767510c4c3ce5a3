"""Language of each document by multinomial naive Bayes over character n-grams.

Letters are lower-cased and every run of other characters counts as one space.
Each three characters in a row are hashed into a fixed number of buckets.  The
model is a matrix of log probabilities, one row per bucket and one column per
language; its size depends on these two numbers alone, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, functions as F

from callgrid.llm.sampling import label_counts

UNDETERMINED = "und"
BUCKETS = 1 << 16
CHUNK = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]`` and ``priors[language]`` are log probabilities."""

    languages: tuple[str, ...]
    weights: np.ndarray
    priors: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of a text's n-grams, in pieces of bounded size; none without letters."""
    for start in range(0, len(text or ""), CHUNK):
        piece = text[max(0, start - 2):start + CHUNK].lower()
        codes = np.frombuffer(piece.encode("utf-32-le"), np.uint32)
        letter = _letters()[codes]
        if not letter.any():
            continue
        codes = np.where(letter, codes, 32)
        codes = codes[letter | np.append(True, letter[:-1])]
        codes = np.concatenate(([32], codes, [32])).astype(np.uint32)
        hashed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77)
        hashed = (hashed + codes[2:]) * np.uint32(0xC2B2AE3D)
        yield hashed >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts = totals.setdefault(label, np.zeros(BUCKETS, np.int64))
            for buckets in ngram_buckets(text):
                counts += np.bincount(buckets, minlength=BUCKETS)
    for label, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"label": label, "bucket": used, "n": counts[used]})


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row that has a language.

    Rows without a language are left out.  Without any labelled row the model
    knows no language and calls every text undetermined.
    """
    languages = label_counts(labelled, lang)
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    counted = (labelled.where(F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("label"))
               .mapInPandas(_count, "label string, bucket long, n long")
               .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((BUCKETS, len(languages)), smoothing)
    column = {label: i for i, label in enumerate(languages)}
    counts[counted["bucket"], counted["label"].map(column).astype(int)] += counted["n"]
    rows = np.array(list(languages.values()), float)
    return LanguageModel(tuple(languages), np.log(counts / counts.sum(0)).astype(np.float32),
                         np.log(rows / rows.sum()))


def predict(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The likeliest language and its posterior probability."""
    total, seen = model.priors.copy(), False
    for buckets in ngram_buckets(text):
        total += model.weights[buckets].sum(0, dtype=float)
        seen = True
    if not seen or not len(total):
        return UNDETERMINED, 0.0
    best = int(total.argmax())
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identified(text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` (its posterior probability) of a text, as one struct.

    The whole text counts, however long.  A null text and one without a letter
    are ``und`` with score 0; equal texts get equal results.
    """
    shared = SparkContext.getOrCreate().broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(shared.value, t) for t in texts],
                            columns=["lang_pred", "score"])

    return identify(text)
