"""Quality scores learnt from preference pairs (Bradley-Terry).

A good text is preferred to a bad one with probability ``sigmoid(s_good -
s_bad)``, where ``s`` is a weighted sum of features of the text alone.  The
weights minimise the logistic loss over pairs of labelled texts, in which each of
them takes part; the cut between good and bad is a quantile of the scores of all
labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType

from callgrid.llm.sampling import label_counts
from callgrid.llm.staging import staged

CHUNK = 1 << 20
# Kinds of characters: letters by case, digits, the two kinds of white space,
# and punctuation by what it usually does in running text.
KINDS = ("upper", "lower", "digit", "space", "newline", ".,;:", "!?", "'\"-()", "#%&*$@=+",
         "<>{}[]|\\/_^~`", "other")
N_FEATURES = len(KINDS) ** 2 + 5
# Texts of the more frequent label in a group, and the least of the other one, on average.
GROUP, LEAST_OF_LABEL = 64, 16


@dataclass(frozen=True)
class QualityModel:
    """``score = sigmoid(weights . features - cut)``."""

    weights: np.ndarray
    cut: float


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point up to the end of the basic plane."""
    def kind(c: str) -> int:
        if c.isupper():
            return 0
        if c.isalpha():
            return 1
        if c.isdigit():
            return 2
        if c == "\n":
            return 4
        if c.isspace():
            return 3
        return next((i for i in range(5, 10) if c in KINDS[i]), len(KINDS) - 1)
    return np.array([kind(chr(c)) for c in range(0x10000)], np.uint8)


def text_features(text: str | None) -> np.ndarray:
    """Which kinds of characters follow each other, how varied words and lines
    are, and how long words, lines and the text are."""
    text = text or ""
    pairs = np.zeros(len(KINDS) ** 2)
    for start in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[max(0, start - 1):start + CHUNK].encode("utf-32-le"), np.uint32)
        kinds = _kinds()[np.minimum(codes, 0xFFFF)].astype(np.int64)
        pairs += np.bincount(kinds[:-1] * len(KINDS) + kinds[1:], minlength=len(pairs))
    words, lines = text.split(), text.split("\n")
    shape = [len(set(words)) / (len(words) or 1), len(set(lines)) / len(lines),
             np.log1p(len(text) / (len(words) or 1)), np.log1p(len(words) / len(lines)),
             np.log1p(len(words)) / 10]
    return np.concatenate((np.sqrt(pairs / max(1, pairs.sum())), shape)).astype(np.float32)


@F.pandas_udf(BinaryType())
def packed_features(texts: pd.Series) -> pd.Series:
    return pd.Series([text_features(t).tobytes() for t in texts], dtype=object)


def unpacked(features: Iterable[bytes]) -> np.ndarray:
    """One row of features for each text."""
    return np.frombuffer(b"".join(features), np.float32).reshape(-1, N_FEATURES).astype(float)


def text_groups(known: DataFrame, key: str, counts: dict) -> DataFrame:
    """All labelled texts dealt into small groups: the features of the ``good`` and of the ``bad`` ones.

    Texts of the rarer label stand in several groups where there would otherwise be too few of them.
    """
    n_groups = -(-max(counts.values()) // GROUP)
    copies = {k: min(n_groups, -(-LEAST_OF_LABEL * n_groups // n)) for k, n in counts.items()}
    first = F.pmod(F.xxhash64(key), F.lit(n_groups))
    more = F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[1]).otherwise(copies[0]) - 1)
    dealt = known.select("label", "features", F.explode(F.transform(more, lambda i: (first + i) % n_groups)).alias("group"))
    return dealt.groupBy("group").agg(
        F.collect_list(F.when(F.col("label") == 1, F.col("features"))).alias("good"),
        F.collect_list(F.when(F.col("label") == 0, F.col("features"))).alias("bad"))


def _slopes(weights: np.ndarray):
    """Number of pairs, slope and curvature of their logistic loss, summed over the groups of a task."""
    def slopes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n_pairs, slope, curve = 0, np.zeros(N_FEATURES), np.zeros((N_FEATURES, N_FEATURES))
        for batch in batches:
            for good, bad in zip(map(unpacked, batch["good"]), map(unpacked, batch["bad"])):
                ahead = (good @ weights)[:, None] - bad @ weights
                lost = 1 / (1 + np.exp(np.clip(ahead, -30, 30)))
                unsure = lost * (1 - lost)
                n_pairs += lost.size
                slope += bad.T @ lost.sum(0) - good.T @ lost.sum(1)
                mixed = good.T @ unsure @ bad
                curve += (good.T * unsure.sum(1)) @ good + (bad.T * unsure.sum(0)) @ bad - mixed - mixed.T
        sums = np.concatenate(([n_pairs], slope, curve.ravel()))
        yield pd.DataFrame({"place": np.arange(len(sums)), "value": sums})
    return slopes


def fit_pairs(groups: DataFrame, ridge: float) -> np.ndarray:
    """Weights that minimise the logistic loss over all pairs of a good and a bad text of a group.

    Each Newton step is one pass over the groups, of which only sums reach the driver.
    """
    weights = np.zeros(N_FEATURES)
    for _ in range(25):
        sums = (groups.mapInPandas(_slopes(weights), "place long, value double")
                .groupBy("place").agg(F.sum("value").alias("value")).toPandas()
                .sort_values("place")["value"].to_numpy())
        slope, curve = np.split(sums[1:] / max(1, sums[0]), [N_FEATURES])
        curve = curve.reshape(N_FEATURES, N_FEATURES) + ridge * np.eye(N_FEATURES)
        step = np.linalg.solve(curve, slope + ridge * weights)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def cut_above(scores: DataFrame, n: int, bins: int = 1 << 12) -> float:
    """A number halfway between the ``n`` lowest scores (column ``raw``) and all others.

    Scores are counted in ever narrower bins, so no task has to hold or sort all of them.
    """
    low, high = scores.agg(F.min("raw"), F.max("raw")).first()
    below = 0
    for _ in range(3):
        width = (high - low) / bins
        if not width:
            break
        place = F.floor((F.col("raw") - low) / width)
        counted = scores.where((F.col("raw") >= low) & (F.col("raw") <= high)).groupBy(place.alias("bin")).count()
        for row in sorted(counted.collect()):
            if below + row["count"] > n:
                low, high = low + row["bin"] * width, low + (row["bin"] + 1) * width
                break
            below += row["count"]
    under, over = scores.agg(F.max(F.when(F.col("raw") < low, F.col("raw"))),
                             F.min(F.when(F.col("raw") >= low, F.col("raw")))).first()
    return over if under is None else (under + over) / 2


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality",
        key: str = "doc_id", ridge: float = 1e-4) -> QualityModel:
    """Learn from every text with label 1 or label 0.

    The cut is the quantile of the scores below which as large a share of the
    labelled texts lies as has label 0.  Other labels are left out.  With only
    one of the two labels every text scores 0.5.
    """
    wanted = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    # Features are joined, not texts: they are small, however long a text is.
    known = staged(docs.select(key, packed_features(text).alias("features")).join(wanted, key), "labelled-features")
    counts = label_counts(known, "label")
    if len(counts) < 2:
        return QualityModel(np.zeros(N_FEATURES), 0.0)
    weights = fit_pairs(staged(text_groups(known, key, counts), "text-groups"), ridge)

    @F.pandas_udf("double")
    def raw_score(features: pd.Series) -> pd.Series:
        return pd.Series(unpacked(features) @ weights)

    scores = staged(known.select(raw_score("features").alias("raw")), "raw-scores")
    return QualityModel(weights, cut_above(scores, counts[0]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: the ``keep`` columns and ``score`` from 0 to 1.

    Scores depend on the whole text and nothing else; a null text scores as an
    empty one.  Repeated rows stay, and ``score`` replaces a kept column of that
    name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = shared.value
        raw = np.array([text_features(t) @ model.weights for t in texts]) - model.cut
        return pd.Series(1 / (1 + np.exp(-np.clip(raw, -30, 30))))

    kept = [c for c in keep if c != "score"]
    return docs.select(*kept, score(F.col(text)).alias("score"))
