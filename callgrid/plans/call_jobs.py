"""Whole call-report jobs: read, check, report and write.

Jobs that write outputs do so as Parquet under an output folder they are
given (a new folder, which the job creates) and return a small summary plus
the main result read back from what was written, so the result no longer
depends on the lineage that produced it.  The CSV job writes nothing and
returns its incoming calls lazily.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession, Window, functions as F

from callgrid.operators import layout, minutes, ranking
from callgrid.plans import calls
from callgrid.session import fresh_dir, parse_tasks
from callgrid.sources import exports, files
from callgrid.sources.tables import read_table

log = logging.getLogger(__name__)


@dataclass
class TextCallReport:
    """Outcome of ``run_text_call_reports``."""

    n_lines: int
    preview: list[Row]
    busiest: DataFrame
    outputs: dict[str, str] = field(default_factory=dict)


def write_quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write every non-call, non-header line with its reason to ``path``."""
    exports.quarantine(lines).write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)


def run_text_call_reports(lines: DataFrame, out_dir: str, k: int = 10) -> TextCallReport:
    """Busiest minutes and calls per weekday from export lines.

    The line count is taken from the input as given (a Parquet table answers
    it from metadata).

    Steps: count every line (headers, blank and bad lines included); drop
    headers wherever they occur; parse every line once and keep the result
    for all outputs; write non-call lines to a quarantine with their file
    and line number instead of failing; log a ten-span preview; write the ``k``
    busiest minutes and the calls per weekday of the start (Sunday first).
    """
    spark = lines.sparkSession
    outputs = {name: f"{out_dir}/{name}"
               for name in ("quarantine", "busiest_minutes", "calls_per_weekday")}

    n_lines = lines.count()
    log.info("export lines: %d", n_lines)

    parsed = exports.parsed_lines(layout.spread(lines, parse_tasks(spark), "file_name", "line_no")).persist()
    try:
        exports.quarantine_of(parsed).write.mode("errorifexists").parquet(outputs["quarantine"])
        spans = exports.spans_of(parsed)
        preview = ranking.preview(spans, 10).collect()
        for row in preview:
            log.info("span %s", row)
        minutes.busiest_minutes(spans, k).write.parquet(outputs["busiest_minutes"])
        minutes.calls_per_weekday(spans).write.parquet(outputs["calls_per_weekday"])
    finally:
        parsed.unpersist()

    busiest = spark.read.parquet(outputs["busiest_minutes"]).orderBy(*minutes.by_load())
    return TextCallReport(n_lines=n_lines, preview=preview, busiest=busiest, outputs=outputs)


def text_call_reports(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten busiest minutes of the whole text report job over ``call_lines``.

    Outputs go to a new folder under the session's checkpoint root.
    """
    report = run_text_call_reports(read_table(spark, table_dir, "call_lines"),
                                   fresh_dir(spark, "text-call-reports"))
    return report.busiest


def file_call_reports(spark: SparkSession, path) -> DataFrame:
    """The text report job over export files, gzip-compressed or plain, as one table.

    Columns ``report``, ``position``, ``label`` and ``n``: the number of lines, the ten
    busiest minutes and the calls per weekday.  A compressed file is read by one
    task; ``spark.callgrid.parseTasks`` spreads its lines before they are parsed.
    Lines set apart keep the path of their file, and numbers that rise within it.
    """
    lines = files.read_lines(spark, path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
    report = run_text_call_reports(lines, fresh_dir(spark, "file-call-reports"))
    weekdays = spark.read.parquet(report.outputs["calls_per_weekday"])
    total = spark.range(1).select(
        F.lit("lines").alias("report"), F.lit(1).alias("position"),
        F.lit(None).cast("string").alias("label"), F.lit(report.n_lines).cast("long").alias("n"))
    rank = F.row_number().over(Window.orderBy(*minutes.by_load()))
    busiest = report.busiest.select(F.lit("minute"), rank,
                                    F.date_format("minute_ts", "yyyy-MM-dd HH:mm"), "n_calls")
    return total.union(busiest).union(weekdays.select(F.lit("weekday"), "dow", "day", "n_calls"))


def validate_call_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quarantine of non-call export lines, written to its own output."""
    lines = calls.call_lines(spark, table_dir)
    return write_quarantine(lines, fresh_dir(spark, "call-quarantine"))


@dataclass
class CsvIncomingReport:
    """Outcome of ``run_csv_incoming_calls``."""

    n_records: int
    preview: list[Row]
    incoming: DataFrame


def run_csv_incoming_calls(spark: SparkSession, path, preview_rows: int = 20) -> CsvIncomingReport:
    """Read call CSV files with the declared schema, count records, list incoming calls.

    The incoming calls are returned lazily; a ``preview_rows`` preview is
    logged.
    """
    records = files.read_calls_csv(spark, path)
    n_records = records.count()
    log.info("CSV records: %d", n_records)
    incoming = calls.incoming_calls(records)
    preview = ranking.preview(incoming, preview_rows).collect()
    for row in preview:
        log.info("incoming %s", row)
    return CsvIncomingReport(n_records=n_records, preview=preview, incoming=incoming)
