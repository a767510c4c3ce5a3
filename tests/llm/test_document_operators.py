"""Operators over documents, against plain computations and on awkward rows."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from callgrid.llm import (
    contamination, fingerprints, language, licenses, mixing, near_duplicates, quality,
    shards, words,
)
from callgrid.llm.staging import staged
from callgrid.operators import components
from tests.llm.made_up import awkward_docs, no_docs, sentence


def test_word_hashes_follow_the_words():
    texts = ["", None, " A b\x0bc\x1cd ", "É é a", "ab " * 3 + "y" * (3 << 20) + " z " + "q r " * 300_000]
    known = {}
    for text in texts:
        expected = (text or "").encode().lower().split()
        found = words.word_hashes(text).tolist()
        assert len(found) == len(expected)
        assert all(known.setdefault(w, h) == h for w, h in zip(expected, found))
    assert len(set(known.values())) == len(known)


def test_license_rules_use_up_sentences(spark):
    # Licence notices written for the test.
    texts = {
        1: "Copyright 2020 A\n\nPermission is hereby granted, free of charge, to any person obtaining a "
           "copy\nof it. The above copyright notice and this permission notice shall be included in all "
           'copies. THE SOFTWARE IS PROVIDED "AS IS". In no event shall the authors be liable.',
        2: "Prose.\nReleased under the MIT License. More.\nLicensed under CC BY-NC 4.0.",
        3: "A licence to sing.", 4: "Nothing.", 5: None}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.licenses, r.n_unknown) for r in licenses.scan_licenses(docs).collect()}
    assert found == {1: (["MIT"], 0), 2: (["MIT", "CC-BY-NC-4.0"], 0), 3: ([], 1), 4: ([], 0), 5: ([], 0)}


def test_licenses_named_without_further_words(spark):
    # Licence statements written for the test.
    texts = {
        "Released under GPLv3.": "GPL-3.0", "GPL v2": "GPL-2.0", "LGPLv3": "LGPL-3.0", "LGPL 2.1": "LGPL-2.1",
        "Under the AGPL.": "AGPL-3.0", "CC-BY-SA 4.0": "CC-BY-SA-4.0", "CC BY-NC\n3.0": "CC-BY-NC-3.0",
        "Creative Commons Attribution 4.0 International": "CC-BY-4.0", "CC0": "CC0-1.0",
        "Creative\nCommons Zero": "CC0-1.0", "MPL 2.0": "MPL-2.0", "Apache 2.0": "Apache-2.0",
        "BSD-3-Clause": "BSD-3-Clause", "2-clause BSD": "BSD-2-Clause",
        "Released into the public\ndomain.": "Unlicense"}
    docs = spark.createDataFrame([(t, f"Prose. {t}") for t in [*texts, "An Apache helicopter."]],
                                 "doc_id string, text string")
    found = {r.doc_id: (r.licenses, r.n_unknown) for r in licenses.scan_licenses(docs).collect()}
    assert found == {**{t: ([name], 0) for t, name in texts.items()}, "An Apache helicopter.": ([], 0)}
    docs = spark.createDataFrame([(1, "Unless required by applicable law or agreed to in writing. It is so. The "
                                      "work is provided as is. You should have received a copy of the GNU text.")],
                                 "doc_id long, text string")
    assert licenses.scan_licenses(docs).first().sentence_ids == ["unless-required", "as-is", "gnu-copy"]


def test_several_licenses_in_a_sentence(spark):
    # Licence statements written for the test.
    texts = {
        "Apache License, Version 2.0 or MIT license": ["apache-2", "mit"],
        "Under MIT and GPL v2.": ["mit", "gpl-2"],
        "GNU General Public License version 2 or the Apache License, version 2.0": ["gpl-2", "apache-2"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "# SPDX-License-Identifier: (ISC OR MIT)\nimport os": ["isc", "mit"],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3-later"],
        "SPDX-License-Identifier: LGPL-2.1-only AND BSD-3-Clause": ["lgpl-2.1", "bsd-3"],
        "GPLv2+": ["gpl-2-later"],
        "GPL v2, mit einer Ausnahme": ["gpl-2"],
        "Copyright 2020 A, all rights reserved": ["all-rights-reserved"],
        "GNU Lesser General Public License as published by the foundation, either version 3 of the License, or "
        "(at your option) any later version": ["lgpl-3-later"]}
    docs = spark.createDataFrame([(t, t) for t in texts], "doc_id string, text string")
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert {t: r.sentence_ids for t, r in found.items()} == texts
    assert set(found["# SPDX-License-Identifier: (ISC OR MIT)\nimport os"].licenses) == {"ISC", "MIT"}
    assert found["SPDX-License-Identifier: GPL-3.0-or-later"].licenses == ["GPL-3.0-or-later"]


def test_language_held_out(spark):
    letters = {"aa": "abcde", "bb": "defgh"}
    rows = [(i, sentence(i, 12, chars), lang) for i in range(40) for lang, chars in letters.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 30"))
    found = docs.where("doc_id >= 30").select("lang", language.identified(F.col("text"), model).alias("f"))
    assert all(r.lang == r.f.lang_pred and 0.5 < r.f.score <= 1 for r in found.collect())


def test_quality_held_out(spark):
    rows = [(i, sentence(i) if i % 2 else sentence(i).replace(" ", "!! ").upper()) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 40").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = quality.fit(docs, labels)
    for row in quality.score_quality(docs.where("doc_id >= 40"), model).collect():
        assert (row.score >= 0.5) == (row.doc_id % 2 == 1)


def test_models_learn_from_every_labelled_text(spark):
    # Random strings made up for the test: labels that can't be learnt, and hardly two equal scores.
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.concat_ws(
        " ", *(F.base64(F.unhex(F.sha2(F.concat("id", F.lit(f"-{i}")), 256))) for i in range(3))).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    scored = quality.score_quality(docs, quality.fit(docs, labels))
    assert scored.where("score >= 0.5").count() == 9000
    weights = language.fit(docs.select(F.lit("aaa").alias("text"), F.lit("xx").alias("lang"))).weights
    assert round(float(np.exp(weights.max() - weights.min()))) == pytest.approx((12_000 + 0.5) / 0.5, rel=1e-4)


def test_components_of_a_long_path(spark):
    path = list(range(30))
    random.Random(0).shuffle(path)
    links = spark.createDataFrame([*zip(path, path[1:]), (40, 41), (41, 40)], "a long, b long")
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {**{n: 0 for n in range(30)}, 40: 40, 41: 40}


def test_near_duplicates_against_all_pairs(spark):
    rows = []
    for base in range(6):
        text = sentence(base, 80).split()
        for change in range(6):
            changed = [f"new{change}" if i in range(change * 3) else w for i, w in enumerate(text)]
            rows.append((base * 10 + change, " ".join(changed)))
    sets = {i: {tuple(t.split()[j:j + 5]) for j in range(len(t.split()) - 4)} for i, t in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id)
               for r in found)


def test_copies_under_one_id_are_compared_once(spark, monkeypatch):
    tables = {}

    def noted(table, name):
        tables[name] = staged(table, name)
        return tables[name]

    monkeypatch.setattr(near_duplicates, "staged", noted)
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text)] * 20 + [(2, text + " end")] * 20, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs.repartition(4)).collect()
    assert [r.component_id for r in found] == [1] * 40
    assert tables["shingle-sets"].count() == 2


def test_near_duplicates_behind_a_shared_notice(spark):
    notice = sentence(5000, 100)
    rows = [(i, f"{notice} {sentence(i, 20)}") for i in range(1, 1201)]
    rows += [(i, f"{notice} {sentence(i, 8)}") for i in (2001, 2002)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {**{i: i for i, _ in rows}, 2002: 2001}


def test_contamination_against_scanning(spark):
    items = [(1, sentence(1, 30)), (1, sentence(1, 30)), (2, "two words"), (3, None), (4, "?!"),
             (None, sentence(5, 20))]
    quoted = sentence(1, 30).split()
    docs = [(1, "x " + " ".join(quoted[3:20]) + " y"), (2, " ".join(quoted[:12])), (3, None),
            (4, "so Two-words " * 3 + sentence(9, 200)), (5, sentence(8, 50))]
    found = contamination.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found.collect()} == {
        1: (19, 17, ["1"], True), 2: (12, 0, [], False), 3: (0, 0, [], False),
        4: (209, 6, ["2"], False), 5: (50, 0, [], False)}


def test_long_items_are_searched_in_portions(spark):
    # A long item, in several portions of its own, among short ones.
    items = spark.createDataFrame([(i, sentence(i, n)) for i, n in enumerate((5, 400, 30, 13, 29))],
                                  "item_id long, text string")
    long = sentence(1, 400).split()
    docs = spark.createDataFrame([(1, "x " + " ".join(long[7:390])), (2, " ".join(long[20:33])), (3, sentence(0, 5)),
                                  (4, " ".join([*long[100:150], "y", sentence(4, 29)]))], "doc_id long, text string")
    whole, cut = (sorted(contamination.contamination(docs, items, words_per_search=most).collect())
                  for most in (1 << 18, 40))
    assert whole == cut
    assert [(r.n_hit, r.item_ids) for r in cut] == [(383, ["1"]), (13, ["1"]), (5, ["0"]), (79, ["1", "4"])]
    assert max(len(words) for _, _, words in contamination.in_portions(
        contamination.item_words(items, "text", "item_id", 13, 40), 40)) <= 40


def test_words_near_their_place(spark):
    docs = spark.createDataFrame([(1, "a b x c d"), (2, "a b c d"), (3, "d c b a a a")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "a b c d")], "item_id long, text string")
    index = contamination.build_index(docs)
    found = contamination.find_items(index, items, apart=1)
    ids = {(r.block, i): v for r in index.collect() for i, v in enumerate(r.ids)}
    near = {(ids[r.block, r.doc], r.exact) for r in found.collect()}
    assert (2, True) in near and (1, False) in near and not {(1, True), (3, True), (3, False)} & near


def test_subset_sum_is_the_largest():
    draw = random.Random(3)
    for _ in range(200):
        lengths = draw.sample(range(30), 4)
        counts, budget = [draw.randint(0, 3) for _ in lengths], draw.randint(0, 80)
        taken = mixing.subset_sum(lengths, counts, budget)
        sums = (sum(map(int.__mul__, lengths, k)) for k in itertools.product(*(range(c + 1) for c in counts)))
        assert all(t <= c for t, c in zip(taken, counts))
        assert sum(map(int.__mul__, lengths, taken)) == max(s for s in sums if s <= budget)


def test_budget_is_filled_beside_a_very_long_document():
    lengths, counts = np.array([100, 1_000_000]), np.array([10_000, 1])
    passes, extra = mixing.fit_budget(lengths, counts, 1_000_000)
    assert passes == 0 and (extra <= counts).all() and (lengths * extra).sum() == 1_000_000


def test_small_sources_are_filled_as_far_as_possible():
    draw = random.Random(8)
    for _ in range(100):
        lengths = draw.sample(range(1, 40), 4) + [draw.randint(200, 900)]
        counts = [draw.randint(0, 3) for _ in lengths[1:]] + [1]
        total = sum(map(int.__mul__, lengths, counts))
        target = draw.randint(0, 2 * total)
        passes, extra = mixing.fit_budget(np.array(lengths), np.array(counts), target)
        sums = (sum(map(int.__mul__, lengths, k)) for k in itertools.product(*(range(c + 1) for c in counts)))
        taken = passes * total + int((np.array(lengths) * extra).sum())
        assert (extra <= counts).all() and passes == target // total
        assert taken == passes * total + max(s for s in sums if s <= target % total)


@pytest.mark.parametrize("lengths, counts, target, taken", [
    ([100, 5000], [10, 1], 5500, 5500), ([5480, 171_504], [4, 1], 173_443, 171_504),
    ([90, 100, 70_000, 400_000], [5000, 5000, 9, 3], 1_100_000, 1_100_000)])
def test_long_documents_are_taken_if_short_ones_do_not_suffice(lengths, counts, target, taken):
    passes, extra = mixing.fit_budget(np.array(lengths), np.array(counts), target)
    assert passes == 0 and (extra <= counts).all() and (np.array(lengths) * extra).sum() == taken


def test_mix_meets_its_targets(spark):
    rows = [(i, s, 5 + i % 17) for i, s in enumerate("aaaaaaaabbbbcc" * 20)] + [(999, None, 30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mixing.with_times_taken(docs, mixing.ranked_weights).collect()
    assert sorted((r.doc_id, r.size) for r in mix) == sorted((i, n) for i, _, n in rows)
    assert abs(sum(r.size * r.times for r in mix) - 1.5 * sum(r[2] for r in rows)) <= 5 * 4
    for source in {r.source for r in mix}:
        own = [r for r in mix if r.source == source]
        assert abs(sum(r.size * r.times for r in own) - own[0].target) <= 30
        assert own[0].target <= 2 * own[0].source_size == 2 * sum(r.size for r in own)
        assert all(0 <= r.times <= 2 for r in own)


@pytest.mark.parametrize("n", [1, 2, 3, 1000])
def test_permutation_is_one_to_one(spark, n):
    places = [r[0] for r in spark.range(n).select(shards.permuted(F.col("id"), n, 5)).collect()]
    assert sorted(places) == list(range(n)) and (n < 1000 or places != sorted(places))


def test_shards_are_even_and_repeatable(spark):
    docs = spark.range(103).select(F.col("id").alias("doc_id"))
    found = shards.assign_shards(docs.repartition(5), 10).collect()
    again = shards.assign_shards(docs.repartition(2), 10).collect()
    assert sorted(found) == sorted(again)
    for shard in range(10):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (10, 11)


def test_fingerprints_find_edited_texts(spark):
    docs = spark.createDataFrame([(i, sentence(i, 30 * (i + 1))) for i in range(12)],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert len(rows) == 12 and all(r.near_edited > 0.25 > r.near_next for r in rows.values())
    codes = np.frombuffer(b"aab cdeee" * 40, np.uint8)
    repetition = fingerprints.window_repetition(codes)
    counts = np.bincount(codes[50:66])
    assert abs(repetition[50] - 1000 * sum(c * np.log2(c) for c in counts if c)) < 9


OPERATORS = {
    "licenses": licenses.scan_licenses,
    "language": lambda d: d.select("doc_id", language.identified(F.col("text"), language.fit(d)).alias("l")),
    "quality": lambda d: quality.score_quality(
        d, quality.fit(d, d.select("doc_id", F.lit(1).alias("quality")))),
    "near_duplicates": near_duplicates.near_duplicates,
    "contamination": lambda d: contamination.contamination(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "mixing": lambda d: mixing.with_times_taken(
        d.withColumn("size", mixing.n_words(F.col("text"))), mixing.ranked_weights),
    "shards": lambda d: shards.assign_shards(d, 3),
    "fingerprints": fingerprints.compare_with_edits,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_awkward_rows_stay(spark, name):
    docs = awkward_docs(spark)
    found = OPERATORS[name](docs).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in docs.collect())
    assert OPERATORS[name](no_docs(spark)).collect() == []
    if name == "near_duplicates":
        groups = {r.doc_id: r.component_id for r in found}
        assert {i: groups[i] for i in (1, 2, 3, 4, 6, 7, 8)} == {1: 1, 2: 1, 3: 3, 4: 4, 6: 1, 7: 7, 8: 8}
    if name == "language":
        assert {r.doc_id for r in found if r.l.lang_pred == "und"} == {3, 4, 5}


def test_alphabets_match_their_patterns():
    text = "".join(map(chr, range(300)))
    by_pattern = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode())
    assert len(words.word_hashes(text, words.ALNUM_WORD)) == len(by_pattern)
