"""Hard negatives for training embedding models.

A good negative for an anchor and one of its positives scores almost as high as the
positive, but has another label.  Each positive opens a window of scores that ends at
its own score.  The positives' scores cut the scale into disjoint slots, so every task
keeps the best few rows per slot only, and the windows, which overlap, are answered
from the slots at and below each positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from callgrid.llm.staging import staged
from callgrid.session import fresh_dir

# Anchors that go out to the tasks together: at most about this many, with about
# this many vector components (16 MB of 32-bit numbers).
ANCHORS, COMPONENTS = 4096, 1 << 22
# Scores that a task holds at once.
CELLS = 1 << 22
LOWEST = np.iinfo(np.int64).min


def usable_rows(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """Rows with an id, a label and a vector of finite numbers, as ``id``, ``label``, ``vector``."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))


def matrices(vectors: pa.ListArray, scale: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and components, scaled to whole numbers, of the vectors of each length."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    found = []
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        found.append((rows, values[starts[rows, None] + np.arange(length)]))
    return found


def inner_products(left: list, right: list, shape: tuple[int, int]) -> np.ndarray:
    """Exact inner products of all vectors with all others; missing components count as 0."""
    scores = np.zeros(shape, np.int64)
    for a, x in left:
        for b, y in right:
            width = min(x.shape[1], y.shape[1])
            if width:
                x_part, y_part = x[:, :width], y[:, :width]
                if np.abs(x_part).max() * np.abs(y_part).max() * width >= 1 << 53:
                    x_part, y_part = x_part.astype(np.int64), y_part.astype(np.int64)
                scores[np.ix_(a, b)] = (x_part @ y_part.T).astype(np.int64)
    return scores


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the ``k`` highest allowed scores in each row; the first of equal ones win."""
    n = scores.shape[1]
    low, high = int(scores.min()), int(scores.max())
    if (high - low + 1) * n >= 1 << 63:
        scores = np.unique(scores, return_inverse=True)[1].reshape(scores.shape)
        low = 0
    order = np.where(allowed, (scores - low) * n + np.arange(n)[::-1], -1)
    k = min(k, n)
    top = np.argpartition(order, n - k, axis=1)[:, n - k:]
    rows, places = np.nonzero(np.take_along_axis(order, top, axis=1) >= 0)
    return rows, top[rows, places]


def first_of_each(found: dict[str, np.ndarray], k: int) -> dict[str, np.ndarray]:
    """The first ``k`` entries of every anchor and slot: highest score, then smallest id."""
    order = np.lexsort((found["id"], -found["score"], found["slot"], found["anchor"]))
    found = {name: values[order] for name, values in found.items()}
    new = np.append(True, (np.diff(found["anchor"]) != 0) | (np.diff(found["slot"]) != 0))[:len(order)]
    starts = np.flatnonzero(new)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return {name: values[rank < k] for name, values in found.items()}


def best_per_slot(rows: DataFrame, anchors: pa.Table, slots: Callable, k: int, scale: int) -> DataFrame:
    """For every anchor and slot its first ``k`` rows, as (``anchor``, ``slot``, ``score``, ``id``).

    ``slots(scores, same_label)`` gives a mask for each slot, over anchors and rows.
    """
    ids = anchors["id"].to_numpy()
    labels = np.array(anchors["label"].to_pylist())
    vectors = anchors["vector"].combine_chunks()
    step = max(1, CELLS // max(1, len(ids)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = matrices(vectors, scale)
        kept = {name: np.zeros(0, np.int64) for name in ("anchor", "slot", "score", "id")}
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step).sort_by("id")
                others = batch["id"].to_numpy()
                scores = inner_products(left, matrices(batch["vector"], scale), (len(ids), len(others)))
                same_label = labels[:, None] == np.array(batch["label"].to_pylist())
                found = [kept]
                for slot, allowed in enumerate(slots(scores, same_label)):
                    a, b = highest(scores, allowed & (ids[:, None] != others), k)
                    found.append({"anchor": ids[a], "slot": np.full(len(a), slot), "score": scores[a, b],
                                  "id": others[b]})
                kept = first_of_each({name: np.concatenate([f[name] for f in found]) for name in kept}, k)
        yield pa.RecordBatch.from_pydict(kept)

    found = rows.mapInArrow(search, "anchor long, slot long, score long, id long")
    rank = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")


def _limits(ids: np.ndarray, positives: pa.Table, n: int) -> np.ndarray:
    """Each anchor's positive scores without repeats, highest first, filled up with the lowest number."""
    limits = np.full((len(ids), n + 1), LOWEST)
    scores: dict[int, set] = {}
    for anchor, score in zip(positives["anchor"].to_pylist(), positives["score"].to_pylist()):
        scores.setdefault(anchor, set()).add(score)
    for row, anchor in enumerate(ids.tolist()):
        upper = sorted(scores.get(anchor, ()), reverse=True)
        limits[row, :len(upper)] = upper
    return limits


def in_windows(positives: DataFrame, negatives: DataFrame, k: int, percent: int) -> DataFrame:
    """The first ``k`` negatives in the window of each positive.

    An anchor's slots in order are one descending list; the list from a positive's own
    slot on begins with the negatives nearest below it.
    """
    merged = negatives.groupBy("anchor").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("order"), "id", "score"))).alias("below"))
    near = F.slice(F.filter("below", lambda n: n["score"] <= F.col("positive_score")), 1, k)
    exact = F.col("positive_score").cast("decimal(20,0)") * percent
    hard = F.filter(near, lambda n: n["score"].cast("decimal(20,0)") * 100 >= exact)
    return (positives.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(merged, "anchor")
            .select("anchor", "positive_id", "positive_score", F.posexplode(hard).alias("rank", "negative"))
            .select(F.col("anchor").alias("anchor_id"), "positive_id", (F.col("rank") + 1).alias("rank"),
                    F.col("negative.id").alias("negative_id"), "positive_score",
                    F.col("negative.score").alias("negative_score")))


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", n_positives: int = 5, n_negatives: int = 5, percent: int = 80,
                   scale: int = 256) -> DataFrame:
    """For each anchor and positive its hardest negatives, ranked from 1.

    A score is the inner product of two vectors whose components are multiplied by
    ``scale`` and rounded down.  An anchor's positives are its ``n_positives`` nearest
    rows of the same label.  Their negatives are the ``n_negatives`` nearest rows of other
    labels that score between ``percent`` hundredths of the positive's score and that score.
    Equal scores are ordered by id.

    Rows take no part if the id, the label, the vector or one of its components is null,
    or a component isn't finite.  Of rows that share an anchor's id the least is the anchor;
    none of them is its positive or negative.  Other repeated rows each count.  Components
    that the shorter of two vectors lacks count as 0.  Scores must fit 64 bits.  Without
    anchors, positives or negatives there are no rows.

    Anchors go to the tasks in blocks of bounded size, and each block reads the table
    twice; no other row leaves its task unless it is among the best of a slot there.
    """
    rows = usable_rows(vectors, key, vector, label)
    least = F.min(F.struct("label", "vector")).alias("row")
    anchors = staged(usable_rows(vectors.where(is_anchor), key, vector, label)
                     .groupBy("id").agg(least).select("id", "row.*"), "anchors")
    n, components = anchors.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()
    n_blocks = max(1, -(-n // ANCHORS), -(-components // COMPONENTS))
    path = fresh_dir(vectors.sparkSession, "hard-negatives")
    for block in range(n_blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).toArrow()
        positives = staged(best_per_slot(rows, chosen, lambda scores, same: [same], n_positives, scale),
                           "positives")
        limits = _limits(chosen["id"].to_numpy(), positives.select("anchor", "score").toArrow(), n_positives)
        n_limits = (limits > LOWEST).sum(axis=1)
        last = limits[np.arange(len(limits)), np.maximum(n_limits, 1) - 1].tolist()
        least_score = np.array([max(-(-x * percent // 100), int(LOWEST)) for x in last], np.int64)

        def slots(scores: np.ndarray, same: np.ndarray, limits=limits, least_score=least_score) -> list:
            wanted = ~same & (scores >= least_score[:, None])
            return [wanted & (scores <= limits[:, i, None]) & (scores > limits[:, i + 1, None])
                    for i in range(n_positives)]

        negatives = best_per_slot(rows, chosen, slots, n_negatives, scale)
        in_windows(positives, negatives, n_negatives, percent).write.mode("append").parquet(path)
    return vectors.sparkSession.read.parquet(path)
