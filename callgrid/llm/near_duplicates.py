"""Groups of documents with nearly equal wording.

Documents are compared as sets of word shingles.  MinHash finds candidates:
two small collections of keys are computed from few hashes each, and every pair
of a key from one and a key from the other is a table key (tensored banding).
That gives 64 tables for the cost of 16 keys.  Sets that meet many unlike ones there
are looked up by their rarest shingles instead (a prefix filter), which misses no
link.  Candidates are confirmed on their full sets, and links are followed to the
smallest id of each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType
from xxhash import xxh3_128_digest

from callgrid.llm.staging import staged
from callgrid.llm.words import mix, shingles
from callgrid.operators.components import components

# Keys per collection and hashes per key.  Two sets with a similarity of 0.8
# share a table with a probability of 0.9994.
KEYS, HASHES = 8, 2
CHUNK = 1 << 16
# Rounds of comparisons within the MinHash tables, before rare shingles replace them.  One
# links most copies; further ones would mostly compare unlike sets that share a passage.
TABLE_ROUNDS = 1
# Counters for how many sets have a shingle; shingles may share one.
COUNTERS = 1 << 20
# Heads of a key in one round: sixteen times as many as in the round before, up to this many.
MOST_HEADS = 256


def half_keys(members: np.ndarray, seed: int = 1) -> np.ndarray:
    """The keys of both collections: minima of ``HASHES`` hash functions each."""
    n = 2 * KEYS * HASHES
    noise = mix(np.arange(seed * 2 * n, (seed + 1) * 2 * n, dtype=np.uint64) + np.uint64(1))
    flip, odd = noise[:n, None], noise[n:, None] | np.uint64(1)
    low = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(members), CHUNK):
        low = np.minimum(low, ((members[start:start + CHUNK] ^ flip) * odd).min(axis=1))
    keys = low.reshape(2 * KEYS, HASHES)
    joined = np.arange(2 * KEYS, dtype=np.uint64)
    for i in range(HASHES):
        joined = mix(joined + keys[:, i])
    return joined.view(np.int64)


def _signatures(size: int):
    def signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, size) for text in batch["text"]]
            yield pd.DataFrame({
                "id": batch["id"], "n": [len(s) for s in sets],
                "same": [xxh3_128_digest(s.tobytes()) for s in sets],
                "keys": [half_keys(s) for s in sets]})
    return signatures


def _sets(size: int):
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "members": [
                shingles(text, size).tobytes() for text in batch["text"]]})
    return sets


@F.pandas_udf(LongType())
def n_shared(left: pd.Series, right: pd.Series) -> pd.Series:
    """Members that two sets have in common."""
    return pd.Series([
        len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), True))
        for a, b in zip(left, right)], dtype="int64")


def table_members(classes: DataFrame) -> DataFrame:
    """Where distinct sets (``id``, ``n``, ``keys``) meet, as (``table_key``, ``id``, ``n``, ``rest``).

    Two sets that meet have at most the smaller ``rest`` in common.  Keys with a
    single set are left out.
    """
    first, second = F.slice("keys", 1, KEYS), F.slice("keys", KEYS + 1, KEYS)
    pairs = F.flatten(F.transform(first, lambda a: F.transform(
        second, lambda b: F.xxhash64(a, b))))
    return _shared_keys(classes.select(F.explode(pairs).alias("table_key"), "id", "n",
                                       F.col("n").alias("rest")))


def _shared_keys(keyed: DataFrame) -> DataFrame:
    shared = keyed.groupBy("table_key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    return keyed.join(shared.select("table_key"), "table_key")


def rare_members(sets: DataFrame, percent: int) -> DataFrame:
    """Where sets (``id``, ``members``) meet by their rarest shingles, like ``table_members``.

    With all shingles in one order, two similar sets share one among the first
    ``n - needed + 1`` of each, where ``needed`` is the least they must have in
    common.  Any order is right; with rare ones first, few sets meet.
    """
    def slots(members: np.ndarray) -> np.ndarray:
        return (members % np.uint64(COUNTERS)).astype(np.int64)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for members in batch["members"]:
                np.add.at(counts, slots(np.frombuffer(members, np.uint64)), 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"slot": used, "sets": counts[used]})

    totals = (sets.select("members").mapInPandas(counted, "slot long, sets long")
              .groupBy("slot").agg(F.sum("sets").alias("sets")).toArrow())
    n_sets = np.zeros(COUNTERS, np.int64)
    n_sets[totals["slot"].to_numpy()] = totals["sets"].to_numpy()

    def rarest(members: np.ndarray) -> np.ndarray:
        needed = -(-len(members) * percent // 100)
        order = np.lexsort((members, n_sets[slots(members)]))
        return members[order[:len(members) - needed + 1]].view(np.int64)

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.frombuffer(members, np.uint64) for members in batch["members"]]
            yield pd.DataFrame({"id": batch["id"], "n": [len(members) for members in found],
                                "keys": [rarest(members) for members in found]})

    keyed = staged(sets.mapInPandas(prefixes, "id long, n long, keys array<long>"), "prefixes")
    return _shared_keys(keyed.select("id", "n", F.posexplode("keys").alias("place", "table_key"))
                        .select("table_key", "id", "n", (F.col("n") - F.col("place")).alias("rest")))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = sets.join(needed, "id", "left_semi")
    left = sets.select(F.col("id").alias("a"), F.col("members").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("members").alias("right"))
    compared = pairs.join(right, "b").join(left, "a").select(
        "a", "b", ((F.octet_length("left") + F.octet_length("right")) / 8).cast("long").alias("n"),
        n_shared("left", "right").alias("shared"))
    return compared.where(F.col("shared") * 100 >= (F.col("n") - F.col("shared")) * percent)


def linked(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The component of every set that is linked with another (``node``, ``component``).

    In each round some sets of every table key are heads, and all others of the key
    that they aren't connected with, and could be similar to, are compared with
    them.  Then the heads are done.  So groups of similar sets cost one comparison
    for each set, however many they are.  Heads are taken from different components,
    and more of them in each round.  Rounds go on until no key has a pair
    left to compare.
    """
    groups = members.select(F.col("id").alias("node"), F.col("id").alias("component")).where(F.lit(False))
    # Two sets can be similar if the ``spare`` of each is at least ``percent`` times the other's ``n``.
    spare = F.col("rest") * (100 + percent) - F.col("n") * percent
    for turn in count():
        if turn == TABLE_ROUNDS:
            crowded = sets.join(members.select("id").distinct(), "id", "left_semi")
            members = staged(rare_members(crowded, percent), "rare-members")
        named = (members.join(groups.withColumnRenamed("node", "id"), "id", "left")
                 .withColumn("component", F.coalesce("component", "id")).withColumn("spare", spare))
        order = F.col("id") if turn < TABLE_ROUNDS else F.col("n")
        bucket = F.pmod(F.xxhash64("component", F.lit(turn)), F.lit(min(16 ** turn, MOST_HEADS)))
        heads = (named.groupBy("table_key", bucket.alias("bucket")).agg(
            F.min(F.struct(order.alias("order"), "id", "n", "rest", "spare", "component")).alias("head"),
            F.min("component").alias("low"), F.max("component").alias("high"),
            F.min("n").alias("least"), F.max("spare").alias("most"))
            .groupBy("table_key").agg(
                F.collect_list("head").alias("heads"), F.min("low").alias("low"),
                F.max("high").alias("high"), F.min("least").alias("least"), F.max("most").alias("most"))
            .where("low < high").drop("low", "high"))
        partners = F.filter("heads", lambda head: (head["component"] != F.col("component"))
                            & (head["spare"] >= F.col("n") * percent)
                            & (F.col("spare") >= head["n"] * percent))
        is_head = F.exists("heads", lambda head: (head["id"] == F.col("id")) & (head["n"] == F.col("n"))
                           & (head["rest"] == F.col("rest")))
        open_keys = staged(
            named.join(heads, "table_key")
            .where((F.col("most") >= F.col("n") * percent) & (F.col("spare") >= F.col("least") * percent))
            .select("table_key", "id", "n", "rest", is_head.alias("is_head"),
                    F.transform(partners, lambda head: head["id"]).alias("partners")), "open-keys")
        if open_keys.isEmpty():
            return groups
        pairs = staged(open_keys.select(F.explode("partners").alias("a"), F.col("id").alias("b"), "is_head")
                       .where("not is_head or a < b").select("a", "b").distinct(), "candidates")
        members = open_keys.where("not is_head").select("table_key", "id", "n", "rest")
        found = staged(confirmed(pairs, sets, percent).select("a", "b"), "similar")
        if not found.isEmpty():
            groups = components(found.unionByName(groups.select(F.col("node").alias("a"),
                                                                F.col("component").alias("b"))))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Two documents are linked if their sets of ``size``-word shingles have at least
    ``percent`` of all their members in common.  ``component_id`` is the smallest
    id that links lead to, and only that document is kept.  Texts of fewer words
    have one shingle, all their words; documents without words are linked with
    none.  Rows that share an id count as one document when links are followed.
    Rows without an id join the group of equal texts that have one, and are kept.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    rows = staged(docs.mapInPandas(
        _signatures(size), "id long, n long, same binary, keys array<long>"), "signatures")
    classes = staged(rows.where("n > 0 and id is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.first("n").alias("n"), F.first("keys").alias("keys")), "sets")
    members = staged(table_members(classes), "table-members")
    # Once for all copies of a text under one id, or each would be compared with each.
    sets = staged(docs.join(members.select("id").distinct(), "id", "left_semi").distinct()
                  .mapInPandas(_sets(size), "id long, members binary"), "shingle-sets")
    groups = linked(members, sets, percent)
    named = (classes.select("same", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("same", F.coalesce("component", "id").alias("component")))
    return (rows.select("id", "n", "same").join(named, "same", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))
