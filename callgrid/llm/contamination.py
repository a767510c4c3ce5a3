"""Benchmark passages found in a corpus through a positional inverted index.

The corpus is cut into blocks of documents.  Each block has its own index: for
every word the ascending positions at which it stands.  A phrase is looked up
from its rarest word, whose positions, less the word's place in the phrase, are
the places where the phrase can start; the lists of the other words, shifted in
the same way, leave the true ones.  Blocks are written once and can be searched
for any benchmark later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from callgrid.llm.staging import staged
from callgrid.llm.words import ALNUM_WORD, word_hashes

INDEX_SCHEMA = ("block long, ids array<long>, ends array<long>, terms binary, "
                "list_ends binary, positions binary")
MATCH_SCHEMA = "block long, doc int, item_id string, start long, end long, exact boolean"


def _index_block(block: int, ids: list, words: list[np.ndarray]) -> dict:
    every = np.concatenate(words)
    positions = np.argsort(every, kind="stable").astype(np.uint32)
    terms, first = np.unique(every[positions], return_index=True)
    return {"block": block, "ids": ids, "ends": np.cumsum([len(w) for w in words]),
            "terms": terms.tobytes(), "positions": positions.tobytes(),
            "list_ends": np.append(first[1:], len(every)).astype(np.uint32).tobytes()}


def build_index(docs: DataFrame, text: str = "text", key: str = "doc_id",
                words_per_block: int = 1 << 20) -> DataFrame:
    """The positional index of all documents, one row per block.

    A block ends with the document that brings it to ``words_per_block`` words.
    ``ids`` are the block's documents, and ``ends`` the position after the last
    word of each.  Documents without words are in the index too.
    """
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, words, total = [], [], 0
        for batch in batches:
            for block, doc_id, doc_text in zip(batch["block"], batch["id"], batch["text"]):
                if not ids:
                    first = block
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                words.append(word_hashes(doc_text, ALNUM_WORD))
                total += len(words[-1])
                if total >= words_per_block:
                    yield pd.DataFrame([_index_block(first, ids, words)])
                    ids, words, total = [], [], 0
        if ids:
            yield pd.DataFrame([_index_block(first, ids, words)])

    rows = docs.select(F.monotonically_increasing_id().alias("block"),
                       F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return staged(rows.mapInPandas(index, INDEX_SCHEMA), "positional-index")


class _Lists:
    """Position lists of one block, and the word at every position."""

    def __init__(self, row: pd.Series):
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.positions = np.frombuffer(row["positions"], np.uint32).astype(np.int64)
        self.ends = np.frombuffer(row["list_ends"], np.uint32).astype(np.int64)
        self.lengths = np.diff(self.ends, prepend=0)
        self.at = np.empty(len(self.positions), np.int64)
        self.at[self.positions] = np.repeat(np.arange(len(self.terms)), self.lengths)

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Number of each word's list, -1 for words that the block lacks."""
        if not len(self.terms):
            return np.full(words.shape, -1)
        found = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[found] == words, found, -1)

    def starts(self, phrases: np.ndarray, apart: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and start of every occurrence of ``phrases`` (list numbers, one
        row each).

        With ``apart``, an occurrence is any place where all words of a phrase
        stand at most that many positions from their place in it.
        """
        rows = np.flatnonzero((phrases >= 0).all(axis=1))
        lengths = self.lengths[phrases[rows]]
        rarest_first = np.argsort(lengths, axis=1, kind="stable")
        place = rarest_first[:, 0]
        term = phrases[rows, place]
        n = self.lengths[term]
        which = np.repeat(np.arange(len(rows)), n)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start = self.positions[(self.ends[term] - n)[which] + within] - place[which]
        inside = (start >= 0) & (start + phrases.shape[1] <= len(self.at))
        which, start = which[inside], start[inside]
        for turn in range(1, phrases.shape[1]):
            place = rarest_first[which, turn]
            term, target = phrases[rows[which], place], start + place
            if apart:
                keys = self.near_keys()
                size = len(self.at) + 1
                found = np.searchsorted(keys, term * size + np.maximum(target - apart, 0))
                found = keys[np.minimum(found, len(keys) - 1)]
                good = (found // size == term) & (np.abs(found % size - target) <= apart)
            else:
                good = self.at[target] == term
            which, start = which[good], start[good]
        return rows[which], start

    def near_keys(self) -> np.ndarray:
        """All lists in one ascending array of list number and position."""
        if not hasattr(self, "_keys"):
            numbers = np.repeat(np.arange(len(self.terms)), self.lengths)
            self._keys = numbers * (len(self.at) + 1) + self.positions
        return self._keys


def item_words(items: DataFrame, text: str, key: str, length: int, most: int) -> DataFrame:
    """Hashed words of the items, a row for each: ``item_id`` and ``words``.

    An item of more than ``most`` words has several rows, which share ``length`` - 1 words,
    so that each of its phrases stands in one of them.  Items without words have none.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, item_text in zip(batch["item_id"], batch["text"]):
                words = word_hashes(item_text, ALNUM_WORD)
                starts = range(0, max(len(words) - length, 0) + 1, most - length + 1) if len(words) else ()
                yield pd.DataFrame({"item_id": [name] * len(starts),
                                    "words": [words[s:s + most].tobytes() for s in starts]}, dtype=object)

    rows = items.select(F.col(key).cast("string").alias("item_id"), F.col(text).alias("text"))
    return rows.mapInPandas(cut, "item_id string, words binary")


def in_portions(rows: DataFrame, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The rows of ``item_words``, read in portions of at most ``most`` words: names, lengths and words."""
    names, words, total = [], [], 0
    for row in rows.toLocalIterator():
        found = np.frombuffer(row["words"], np.uint64)
        if names and total + len(found) > most:
            yield np.array(names, object), np.array([len(w) for w in words]), np.concatenate(words)
            names, words, total = [], [], 0
        names.append(row["item_id"])
        words.append(found)
        total += len(found)
    if names:
        yield np.array(names, object), np.array([len(w) for w in words]), np.concatenate(words)


def phrases_of(lengths: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Every ``length`` consecutive words of items that follow each other, or all words of a
    shorter item: by phrase length, the item and the first word of each phrase."""
    begins = np.cumsum(lengths) - lengths
    sizes = np.minimum(lengths, length)
    for size in np.unique(sizes):
        items = np.flatnonzero(sizes == size)
        n = lengths[items] - size + 1
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield int(size), np.repeat(items, n), np.repeat(begins[items], n) + within


def _spans(item: np.ndarray, doc: np.ndarray, start: np.ndarray, size: int) -> pd.DataFrame:
    """Occurrences merged into the longest stretches of each item in each document."""
    order = np.lexsort((start, doc, item))
    item, doc, start = item[order], doc[order], start[order]
    new = np.append(True, (item[1:] != item[:-1]) | (doc[1:] != doc[:-1])
                    | (start[1:] > start[:-1] + size))[:len(item)]
    first = np.flatnonzero(new)
    last = np.append(first, len(item))[1:] - 1
    return pd.DataFrame({"item": item[first], "doc": doc[first], "start": start[first],
                         "end": start[last] + size})


def find_items(index: DataFrame, items: DataFrame, text: str = "text", key: str = "item_id",
               length: int = 13, apart: int = 0, words_per_search: int = 1 << 18) -> DataFrame:
    """Where phrases of the items stand in the indexed documents.

    A phrase is ``length`` consecutive words, or a whole shorter item.  Returns
    one row per unbroken stretch of an item's phrases: ``block`` and ``doc`` (the
    document's place in the block), ``item_id``, and word positions ``start`` and
    ``end`` (exclusive) in the block.  ``exact`` is false for matches found only
    because words may stand ``apart`` positions from their place.

    The index is searched for ``words_per_search`` words of items at a time, eight bytes
    each, which is all that is ever sent to the tasks.  Stretches of a longer item may overlap.
    """
    spark = index.sparkSession
    found = spark.createDataFrame([], MATCH_SCHEMA)
    for portion in in_portions(item_words(items, text, key, length, words_per_search), words_per_search):
        shared = spark.sparkContext.broadcast(portion)

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            names, lengths, words = shared.value
            phrases = list(phrases_of(lengths, length))
            for batch in batches:
                for _, row in batch.iterrows():
                    lists, ends = _Lists(row), np.asarray(row["ends"])
                    numbers = lists.numbers(words)
                    absent = np.append(0, np.cumsum(numbers < 0))
                    for size, item, first in phrases:
                        there = np.flatnonzero(absent[first + size] == absent[first])
                        terms = numbers[first[there, None] + np.arange(size)]
                        for gap in {0, apart}:
                            which, start = lists.starts(terms, gap)
                            doc = np.searchsorted(ends, start, side="right")
                            whole = start + size <= ends[doc] if len(doc) else doc.astype(bool)
                            spans = _spans(item[there[which[whole]]], doc[whole], start[whole], size)
                            yield pd.DataFrame({
                                "block": row["block"], "doc": spans["doc"],
                                "item_id": names[spans["item"]], "start": spans["start"],
                                "end": spans["end"], "exact": gap == 0})

        found = found.unionByName(staged(index.mapInPandas(search, MATCH_SCHEMA), "benchmark-matches"))
        shared.unpersist()
    return found


def contamination(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id",
                  length: int = 13, least_percent: int = 5, words_per_search: int = 1 << 18) -> DataFrame:
    """Per document: how much of it stands in benchmark items.

    Returns the key, ``n_words``, ``n_hit`` (words inside an occurrence of an
    item's phrase), ``item_ids`` (distinct, sorted as strings) and
    ``contaminated``: whether hit words make up ``least_percent`` of the text.
    Null texts, and items without words, have no phrases.  Repeated rows are
    documents of their own.
    """
    index = build_index(docs, text, key)
    spans = find_items(index, items, length=length, words_per_search=words_per_search).where("exact")
    before = Window.partitionBy("block", "doc").orderBy("start", "end").rowsBetween(
        Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("start"), F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = (spans.withColumn("new", F.greatest(F.col("end") - covered, F.lit(0)))
            .groupBy("block", "doc").agg(F.sum("new").alias("n_hit"),
                                         F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    rows = (index.select("block", "ends", F.posexplode("ids").alias("doc", key))
            .select("block", "doc", key,
                    (F.element_at("ends", F.col("doc") + 1) - F.when(
                        F.col("doc") > 0, F.try_element_at("ends", F.col("doc"))).otherwise(0))
                    .alias("n_words")))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return rows.join(hits, ["block", "doc"], "left").select(
        key, "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (n_hit * 100 >= F.col("n_words") * least_percent)).alias("contaminated"))
