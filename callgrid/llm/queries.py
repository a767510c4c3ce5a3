"""The corpus operators over the stored tables, with production settings.

Each function takes the session and the folder of the tables and returns its
operator's full result, one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from callgrid.llm import (
    chat_format, chat_repair, contamination, fingerprints, language, licenses, mixing, near_duplicates,
    page_text, quality, shards, warc,
)
from callgrid.llm.sampling import is_held_out
from callgrid.llm.staging import staged
from callgrid.sources.tables import read_table


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, table_dir, "documents")
    model = language.fit(docs.where(~is_held_out()))
    found = docs.select("doc_id", language.identified(F.col("text"), model).alias("found"))
    return found.select("doc_id", is_held_out().alias("held_out"), "found.lang_pred", "found.score")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labelled ones."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, table_dir, "labels").select("doc_id", "quality")
    model = quality.fit(docs, labels.where(~is_held_out()))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's place among 40 shards of equally many rows."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, table_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = shards.assign_shards(docs, 40, ("doc_id", "size", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return licenses.scan_licenses(read_table(spark, table_dir, "documents"))


def document_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half corpora takes."""
    docs = read_table(spark, table_dir, "documents").select(
        "doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    mix = mixing.with_times_taken(staged(docs, "document-sizes"), mixing.ranked_weights)
    return mix.select("doc_id", "source", "size", "source_size", "target",
                      (F.col("size") * F.col("times")).alias("taken"))


def document_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, table_dir, "documents"), size=4)


def benchmark_contamination(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = contamination.contamination(read_table(spark, table_dir, "documents"),
                                        read_table(spark, table_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = page_text.extract_text(read_table(spark, table_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_fingerprints(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fingerprints of every document, tried on an edited copy and on the next document."""
    return fingerprints.compare_with_edits(read_table(spark, table_dir, "documents"))


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The archive record of every web page, as read back from the archives."""
    return warc.archived(read_table(spark, table_dir, "pages"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What every conversation reads back as from its formatted text, in short.

    ``turns_sha256`` digests the roles and texts of all turns, ``loss_sha256`` what a model
    is trained to write.
    """
    chats = chat_format.format_chats(conversations).withColumn("formatted", chat_format.formatted_text())
    read = chats.select("conv_id", "formatted", chat_format.parsed(F.col("formatted")).alias("turns"),
                        chat_format.trained_text().alias("trained"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def repair_digests(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns for each of ``conv_ids``.

    A conversation of which no turn is left has no faults and needs no edits.
    """
    plans, turns = chat_repair.repair_chats(conversations)
    lines = F.sort_array(F.collect_list(F.struct("position", F.concat("role", F.lit(":"), "text").alias("line"))))
    texts = turns.groupBy("conv").agg(F.array_join(F.transform(lines, lambda t: t["line"]), "\n").alias("repaired"))
    wanted = conv_ids.select(F.struct("conv_id").alias("conv")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return wanted.join(plans, "conv", "left").join(texts, "conv", "left").select(
        "conv.conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("edits", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))
