"""Prepares a text corpus for training a language model.

The stages run in order over everything their predecessor kept.  Each takes the
session, the documents and the folder of the other tables, and returns the
documents that go on, with the same columns; the last one adds each document's
``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from callgrid.llm import contamination, language, mixing, near_duplicates, shards
from callgrid.llm.staging import staged
from callgrid.sources.exports import keep_rows
from callgrid.sources.tables import read_table

N_SHARDS = 40
# Stages that compare documents know them by their text: ids may repeat or be null.
TEXT = "pipeline_text"


def with_text_number(docs: DataFrame) -> DataFrame:
    return docs.withColumn(TEXT, F.xxhash64("text"))


def identify_language(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Names the language of unlabelled documents, and drops those without any letter.

    In a corpus without any label no language can be learnt, and all with a letter stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identified(F.col("text"), model)["lang_pred"]
    named = [F.coalesce("lang", found).alias("lang") if c == "lang" else F.col(c) for c in docs.columns]
    # As one step, so that each text is judged once for both the choice and the name.
    return keep_rows(docs, found != language.UNDETERMINED, *named)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keeps one document of each group with nearly equal wording.

    Of equal texts that is the one with the smallest ``doc_id``.  Documents without words stay.
    """
    rows = with_text_number(docs)
    texts = staged(near_duplicates.near_duplicates(rows, key=TEXT).groupBy(TEXT).agg(
        F.bool_and("kept").alias("kept"),
        ((F.max("n_shingles") > 0) & (F.count(F.lit(1)) > 1)).alias("repeated")), "judged-texts")
    single = rows.join(texts.where("repeated or not kept"), TEXT, "left_anti").select(*docs.columns)
    first = F.min_by(F.struct(*docs.columns), F.struct(F.col("doc_id").isNull(), "doc_id"))
    repeated = (rows.join(texts.where("repeated and kept"), TEXT, "left_semi")
                .groupBy(TEXT).agg(first.alias("doc")).select("doc.*"))
    return single.unionByName(repeated)


def drop_contaminated(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drops documents that quote benchmark items at length."""
    rows = with_text_number(docs)
    found = contamination.contamination(rows, read_table(spark, table_dir, "benchmark"), key=TEXT)
    return rows.join(found.where("contaminated").select(TEXT), TEXT, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Brings the sources to their target weights by leaving out and repeating documents."""
    sized = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source",
                        mixing.n_words(F.col("text")).alias("size"))
    mix = mixing.with_times_taken(sized, mixing.ranked_weights)
    repeated = F.explode(F.array_repeat(F.lit(1), F.col("times"))).alias("copy")
    return mix.select("doc", repeated).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Shuffles the documents into shards of equally many rows."""
    return shards.assign_shards(docs, N_SHARDS)


STAGES = [
    ("language ID", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the documents, each written before the next one reads it."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs
