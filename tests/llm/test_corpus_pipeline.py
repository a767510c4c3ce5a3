"""The corpus pipeline on awkward and empty documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.made_up import SCHEMA, awkward_docs, no_docs, sentence


def test_stages_take_effect(spark, tmp_path):
    benchmark = spark.createDataFrame([(1, sentence(2))], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = awkward_docs(spark), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        kept[name] = [r.doc_id for r in docs.collect()]
        if name != "sharding":
            assert docs.columns == columns
    assert sorted(map(str, kept["language ID"])) == ["1", "2", "6", "6", "7", "8", "None"]
    assert sorted(map(str, kept["near-duplicate removal"])) == ["1", "7", "8", "None"]
    assert sorted(map(str, kept["sharding"])) == sorted(map(str, kept["source mixing"]))


def test_stages_on_no_documents(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs(spark), str(tmp_path)).collect() == []


def test_an_unlabelled_corpus_stays(spark, tmp_path):
    docs = spark.createDataFrame([(i, sentence(i), None, "a", None, None) for i in range(9)] + [
        (9, "12 !", None, "a", None, None)], SCHEMA)
    kept = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(9))


def test_missing_languages_are_filled_in(spark, tmp_path):
    rows = [(i, sentence(i, letters="abcde" if i % 2 else "vwxyz"), None if i < 4 else "xy"[i % 2], "a", None, None)
            for i in range(40)]
    named = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert {r.doc_id: r.lang for r in named.collect()} == {i: "xy"[i % 2] for i in range(40)}


def test_rows_with_one_id_are_told_apart(spark, tmp_path):
    spark.createDataFrame([("b", sentence(1))], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    texts = [(1, sentence(1)), (1, sentence(2)), (1, sentence(2)), (None, sentence(3)), (None, sentence(3)), (2, sentence(4))]
    docs = spark.createDataFrame([(i, text, None, "a", None, None) for i, text in texts], SCHEMA)
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_contaminated):
        docs = stage(spark, docs, str(tmp_path))
        expected = sorted(sentence(i) for i in ((1, 2, 3, 4) if stage is corpus_pipeline.drop_near_duplicates else (2, 3, 4)))
        assert sorted(r.text for r in docs.collect()) == expected
