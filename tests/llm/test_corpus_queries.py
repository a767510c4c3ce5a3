"""The corpus queries over the stored odd tables, against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

from callgrid.llm import queries

WORD = r"[^\x20\x09-\x0D]+"
ALNUM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def stored(spark, table_dir: str, table: str) -> list:
    return spark.read.parquet(f"{table_dir}/{table}.parquet").collect()


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_contamination_digests(spark, odd):
    windows = {}
    for item in stored(spark, odd, "benchmark"):
        words = tuple(re.findall(ALNUM, lowered(item.text)))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(words[i:i + size], set()).add(str(item.item_id))
    sizes, want = {len(w) for w in windows}, {}
    for doc in stored(spark, odd, "documents"):
        words = tuple(re.findall(ALNUM, lowered(doc.text)))
        hit, items = set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(words[i:i + size]):
                    hit.update(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want[doc.doc_id] = (len(words), len(hit), len(items), digest, 0 < len(hit) and 20 * len(hit) >= len(words))
    got = {r.doc_id: tuple(r)[1:] for r in queries.benchmark_contamination(spark, odd).collect()}
    assert got == want


def test_shards_are_even_with_sizes_and_checksums(spark, odd):
    texts = {r.doc_id: (r.text or "").encode() for r in stored(spark, odd, "documents")}
    rows = queries.document_shards(spark, odd).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
        i: (len(text) + 16, zlib.crc32(text)) for i, text in texts.items()}
    counts = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(counts.values()) - min(counts[s] for s in range(40)) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, i) for s, n in counts.items() for i in range(n)}


def test_mix_takes_whole_documents(spark, odd):
    sizes = {r.doc_id: (r.source, len(re.findall(WORD, r.text or ""))) for r in stored(spark, odd, "documents")}
    totals = Counter()
    for source, size in sizes.values():
        totals[source] += size
    rows = queries.document_mix(spark, odd).collect()
    assert {r.doc_id: (r.source, r.size) for r in rows} == sizes and len(rows) == len(sizes)
    assert all(r.source_size == totals[r.source] and r.taken in (0, r.size, 2 * r.size) for r in rows)
