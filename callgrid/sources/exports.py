"""Call export lines held in a table: ``file_name``, ``line_no``, ``line``.

Landed export files are often kept as a line table (one row per line with
its file and position) so that every line can be traced back.  These
functions read calls, quarantine rows and CSV records from such a table.
They are narrow transformations: no shuffle, and filters and column pruning
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from callgrid.functions.lines import (
    bad_reason,
    end_text,
    export_file_date,
    is_header,
    start_text,
    strip_cr,
)
from callgrid.functions.timegrid import parse_time
from callgrid.sources.files import CALL_CSV_OPTIONS, CALL_CSV_SCAN_SCHEMA, type_call_fields


def drop_headers(lines: DataFrame) -> DataFrame:
    """Every line not starting with the header text, wherever it occurs.

    Blank, malformed and repeated lines stay.  ``line`` loses its trailing
    carriage return.
    """
    text = strip_cr("line")
    return (lines.where(~is_header(text))
            .select("file_name", "line_no", text.alias("line")))


def keep_rows(df: DataFrame, condition, *columns) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, as ``columns``.

    A plain ``where`` over computed columns is pushed below the projection
    that computes them, with the expressions copied into it, so an expensive
    parse would run once in the filter and again in the projection (and
    before any repartition).  Emitting zero or one row per input row from a
    generator keeps the condition where it is written.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def _fields(lines: DataFrame, *keep: str) -> DataFrame:
    """Stripped text and its first two fields, each computed once per line.

    Separate projections keep Catalyst from inlining the stripped text into
    every test that reads it.
    """
    text = lines.select("file_name", "line_no", *keep, strip_cr("line").alias("_text"))
    return text.select("*", start_text("_text").alias("_f1"), end_text("_text").alias("_f2"))


def call_spans(lines: DataFrame, *keep: str, with_text: bool = False) -> DataFrame:
    """One row per call line: ``file_name``, ``line_no``, ``start_time``, ``end_time``.

    A call line is a non-header line whose first two comma-separated fields
    are valid times; reversed and zero-length spans stay, every other line
    gives no row.  ``keep`` names further input columns to carry along;
    ``with_text`` adds the line without its carriage return as ``text``.
    """
    spans = _fields(lines, *keep).select(
        "file_name", "line_no", *keep, "_text",
        parse_time("_f1").alias("start_time"), parse_time("_f2").alias("end_time"))
    is_call = (~is_header("_text") & F.col("start_time").isNotNull()
               & F.col("end_time").isNotNull())
    text = [F.col("_text").alias("text")] if with_text else []
    return keep_rows(spans, is_call, "file_name", "line_no", *keep, *text,
                     "start_time", "end_time")


def parsed_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Every line parsed once: ``file_name, line_no, start_time, end_time,
    header, reason, line`` (and the ``keep`` columns).

    ``reason`` is the first failed test of a non-header, non-call line (null
    for headers and calls); ``line``, the stripped text, is kept only for
    those lines, so a cached copy costs little more than the spans.
    """
    times = _fields(lines, *keep).select(
        "file_name", "line_no", *keep, "_text",
        parse_time("_f1").alias("start_time"), parse_time("_f2").alias("end_time"))
    reason = bad_reason("_text", "start_time", "end_time")
    checked = times.select("file_name", "line_no", *keep, "_text", "start_time", "end_time",
                           is_header("_text").alias("header"), reason.alias("reason"))
    return checked.select("file_name", "line_no", *keep, "start_time", "end_time", "header",
                          "reason",
                          F.when(F.col("reason").isNotNull(), F.col("_text")).alias("line"))


def quarantine_of(parsed: DataFrame) -> DataFrame:
    """The quarantined lines of ``parsed_lines``: ``file_name, line_no, line, reason``."""
    return keep_rows(parsed, F.col("reason").isNotNull(), "file_name", "line_no", "line", "reason")


def spans_of(parsed: DataFrame) -> DataFrame:
    """The call spans of ``parsed_lines``: ``file_name, line_no, start_time, end_time``."""
    is_call = (~F.col("header") & F.col("start_time").isNotNull()
               & F.col("end_time").isNotNull())
    return keep_rows(parsed, is_call, "file_name", "line_no", "start_time", "end_time")


def quarantine(lines: DataFrame) -> DataFrame:
    """Every non-header line that is not a call, with the first failed test.

    Columns ``file_name``, ``line_no``, ``line`` (without the trailing
    carriage return) and ``reason``: ``blank``, ``too_few_fields``,
    ``bad_start`` or ``bad_end``.
    """
    return quarantine_of(parsed_lines(lines))


def csv_records(lines: DataFrame, *keep: str) -> DataFrame:
    """The records a CSV reader with a header yields from the stored files.

    Mirrors ``sources.files.read_calls_csv``: each file's first line (the
    header, line 1) and blank lines are skipped, repeated headers mid-file
    are records, fields follow CSV quoting and bind by position, and times
    are strictly parsed.  Blank means only characters up to U+0020, as the
    CSV reader trims.  ``keep`` names input columns to carry along.
    """
    text = lines.select(F.col("line_no").alias("_no"), *keep, strip_cr("line").alias("_text"))
    parsed = text.select("_no", *keep, "_text", F.from_csv(
        "_text", CALL_CSV_SCAN_SCHEMA.simpleString(), CALL_CSV_OPTIONS).alias("r"))
    is_record = (F.col("_no") != 1) & ~F.col("_text").rlike(r"^[\x00-\x20]*\z")
    records = keep_rows(parsed, is_record, *keep, "r").select(*keep, "r.*")
    return type_call_fields(records, *keep)


def with_file_date(df: DataFrame) -> DataFrame:
    """Add ``file_date``, the day named in the export file's path."""
    return df.withColumn("file_date", export_file_date("file_name"))
