"""Call export reports over the stored line table ``call_lines``.

``call_lines`` holds every line of every landed export file with its
``file_name``, ``line_no`` and ``landed_at``.  Each function here is a
named report: it takes a session and the folder of the stored tables and
returns a lazy DataFrame.  Reports that speak of *calls* use the text
reading (header lines dropped, first two fields parsed as times, quotes not
interpreted); reports that speak of *records* use the CSV reading (first line
of a file skipped, CSV quoting, source and direction bound by position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from callgrid.functions.lines import (
    KIND_BAD,
    KIND_BLANK,
    KIND_CALL,
    KIND_HEADER,
    export_file_date,
    line_kind,
)
from callgrid.functions.timegrid import (
    add_minutes,
    minute_after,
    minute_floor,
    minute_grid,
    weekday_label,
    weekday_number,
)
from callgrid.operators import heavy_hitters, layout, minutes
from callgrid.operators.ranking import preview, top_k
from callgrid.session import parse_tasks
from callgrid.sources import exports
from callgrid.sources.tables import read_table

INCOMING = "IN"
BLOCK_LINES = 1 << 16


def call_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored export lines.

    Parsing a line costs far more than reading it.  For a table stored in few
    splits, the session setting ``spark.callgrid.parseTasks`` hashes the lines
    on their key over that many tasks first.
    """
    return layout.spread(read_table(spark, table_dir, "call_lines"), parse_tasks(spark),
                         "file_name", "line_no")


def _spans(spark: SparkSession, table_dir: str, *keep: str) -> DataFrame:
    return exports.call_spans(call_lines(spark, table_dir), *keep)


def _records(spark: SparkSession, table_dir: str) -> DataFrame:
    """CSV records with both times present: the input of the record reports."""
    records = exports.csv_records(call_lines(spark, table_dir))
    both = F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    return exports.keep_rows(records, both, *records.columns)


def _incoming(records: DataFrame) -> DataFrame:
    """Records whose direction is exactly ``IN`` (case-sensitive, untrimmed)."""
    return records.where(F.col("direction") == INCOMING)


# --- lines -----------------------------------------------------------------

def drop_header_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every export line except headers, wherever in a file they occur."""
    return exports.drop_headers(call_lines(spark, table_dir))


def parse_call_spans(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each call line's start and end as zoneless timestamps."""
    return _spans(spark, table_dir)


def quarantined_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Non-header lines that are not calls, with the first failed test."""
    return exports.quarantine(call_lines(spark, table_dir))


def call_file_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per export file: lines by kind, and calls exported after their start day.

    ``n_headers + n_blank + n_bad + n_calls = n_lines`` for every file.
    """
    parsed = exports.parsed_lines(call_lines(spark, table_dir), "landed_at")
    kind = line_kind("header", "reason")
    typed = parsed.select(
        "file_name", "landed_at", kind.alias("kind"),
        F.to_date("start_time").alias("start_date"),
        export_file_date("file_name").alias("file_date"),
    )

    def count_kind(kind: str, extra=None):
        cond = F.col("kind") == kind
        if extra is not None:
            cond = cond & extra
        return F.count_if(cond).cast("bigint")

    return typed.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        count_kind(KIND_HEADER).alias("n_headers"),
        count_kind(KIND_BLANK).alias("n_blank"),
        count_kind(KIND_BAD).alias("n_bad"),
        count_kind(KIND_CALL).alias("n_calls"),
        count_kind(KIND_CALL, F.col("start_date") < F.col("file_date")).alias("n_late"),
    )


def duplicate_call_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Call lines logged more than once in the same file, compared byte for byte.

    Copies are first counted within blocks of a file's lines, so a line repeated
    very many times costs one row per block afterwards.  Both steps have as many
    tasks as the lines need, whatever the splits of the table, and hold little at once.
    """
    lines = call_lines(spark, table_dir)
    tasks = layout.tasks_for(lines)
    block = F.floor(F.col("line_no") / BLOCK_LINES)
    spans = exports.call_spans(lines, with_text=True).select(
        "file_name", block.alias("block"), F.col("text").alias("line"), "line_no")
    in_blocks = spans.repartition(tasks, "file_name", "block").groupBy("file_name", "block", "line").agg(
        F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line_no"))
    groups = in_blocks.repartition(tasks, "file_name", "line").groupBy("file_name", "line").agg(
        F.sum("n_copies").alias("n_copies"), F.min("first_line_no").alias("first_line_no"))
    return groups.where(F.col("n_copies") >= 2)


def late_call_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calls exported in a file dated after the calendar day of their start."""
    spans = exports.with_file_date(_spans(spark, table_dir))
    start_date = F.to_date("start_time")
    late = spans.where(start_date < F.col("file_date"))
    return late.select("file_name", "line_no", "start_time", "file_date",
                       F.datediff("file_date", start_date).alias("days_late"))


def late_lines_per_landing_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Late call lines per day their file landed and number of days late.

    Shows how long a daily report must wait before a day's calls are
    complete: ``landed_date, days_late, n_lines``.
    """
    spans = exports.with_file_date(_spans(spark, table_dir, "landed_at"))
    start_date = F.to_date("start_time")
    late = spans.where(start_date < F.col("file_date"))
    return late.groupBy(F.to_date("landed_at").alias("landed_date"),
                        F.datediff("file_date", start_date).alias("days_late")).agg(
        F.count(F.lit(1)).alias("n_lines"))


# --- per call --------------------------------------------------------------

def call_minute_bounds(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per call: the start's minute, the minute after the end's, start plus one minute."""
    return _spans(spark, table_dir).select(
        "file_name", "line_no",
        minute_floor("start_time").alias("start_minute"),
        minute_after("end_time").alias("end_next_minute"),
        add_minutes("start_time", 1).alias("start_plus_one"),
    )


def call_minute_grids(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per call: every whole minute its span touches, one past the end included."""
    return _spans(spark, table_dir).select(
        "file_name", "line_no", minute_grid("start_time", "end_time").alias("grid"))


def expand_call_minutes(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per call and minute of its grid: the input of all minute reports."""
    return minutes.expand_minutes(_spans(spark, table_dir), "file_name", "line_no")


def call_weekdays(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per call: weekday of its start as a number from Sunday and as a label."""
    dow = weekday_number("start_time")
    return _spans(spark, table_dir).select(
        "file_name", "line_no", dow.alias("dow"), weekday_label(dow).alias("day"))


# --- minute and weekday reports over calls ---------------------------------

def earliest_minutes(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` earliest minutes of the expanded grids, repeats kept."""
    expanded = minutes.expand_minutes(_spans(spark, table_dir))
    return top_k(expanded, k, F.col("minute_ts").asc())


def minute_call_histogram(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many call grids hold each minute, every held minute included."""
    return minutes.minute_histogram(_spans(spark, table_dir))


def busiest_minutes(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` minutes held by the most call grids, ties by earlier minute."""
    return minutes.busiest_minutes(_spans(spark, table_dir), k)


def calls_per_weekday(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calls per weekday of the start, Sunday first; days without calls absent."""
    return minutes.calls_per_weekday(_spans(spark, table_dir))


def calls_per_date(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calls per calendar date of the start, with its weekday."""
    return minutes.calls_per_date(_spans(spark, table_dir))


def minute_load_by_weekday_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Expanded grid minutes per weekday and hour of the minute itself."""
    return minutes.minute_load_by_weekday_hour(_spans(spark, table_dir))


def concurrent_calls_per_minute(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calls in progress in each minute, from the start's minute to the end's."""
    return minutes.concurrency_histogram(_spans(spark, table_dir))


def busiest_minute_per_date(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per calendar date, the minute held by the most grids that day."""
    return minutes.busiest_minute_per_date(minute_call_histogram(spark, table_dir))


def approx_busiest_minutes(spark: SparkSession, table_dir: str, k: int = 10,
                           epsilon: float = 0.001) -> DataFrame:
    """Approximate busiest minutes; counts within ``epsilon`` x expanded rows.

    Every task keeps a sketch of fixed size, so it stays cheap when the counted
    values are too many to count exactly.
    """
    expanded = minutes.expand_minutes(_spans(spark, table_dir))
    return heavy_hitters.frequent_values(expanded, "minute_ts", k, epsilon, name="n_calls")


# --- reports over CSV records -----------------------------------------------

def busiest_minutes_by_source(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Per source label as recorded, its ``k`` busiest minutes ranked 1..k."""
    return minutes.busiest_minutes_per_group(_records(spark, table_dir), "source", k)


def busiest_minutes_by_direction(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Per direction value as recorded, its ``k`` busiest minutes ranked 1..k."""
    return minutes.busiest_minutes_per_group(_records(spark, table_dir), "direction", k)


def busiest_minutes_incoming(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` minutes held by the most grids of incoming calls."""
    return minutes.busiest_minutes(_incoming(_records(spark, table_dir)), k)


def incoming_calls_per_weekday(spark: SparkSession, table_dir: str) -> DataFrame:
    """Incoming calls per weekday of the start, Sunday first."""
    return minutes.calls_per_weekday(_incoming(_records(spark, table_dir)))


def calls_per_weekday_by_direction(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calls per weekday of the start and direction value as recorded."""
    return minutes.calls_per_weekday(_records(spark, table_dir), "direction")


def calls_per_source(spark: SparkSession, table_dir: str) -> DataFrame:
    """Calls and grid minutes per source label as recorded."""
    return minutes.calls_and_minutes_per_group(_records(spark, table_dir), "source")


def call_duration_percentiles_by_source(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per source label: calls, median, 95th percentile and longest duration (seconds)."""
    return minutes.duration_percentiles_per_group(_records(spark, table_dir), "source")


def approx_distinct_sources_per_date(spark: SparkSession, table_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct source labels calling on each start date.

    HyperLogLog++ sketches merge across tasks; ``rsd`` is the relative
    standard deviation of the estimate.
    """
    records = _records(spark, table_dir)
    return records.groupBy(F.to_date("start_time").alias("call_date")).agg(
        F.approx_count_distinct("source", rsd).cast("double").alias("n_sources_est"))


def incoming_calls(records: DataFrame) -> DataFrame:
    """Incoming records: source, direction and the start time twice.

    The start time is selected twice and the end time never, as this report
    has always listed it; the second copy is named ``start_time_2``.  Records with a
    null start time still qualify.
    """
    return _incoming(records).select(
        "source", "direction", "start_time", F.col("start_time").alias("start_time_2"))


def incoming_calls_preview(spark: SparkSession, table_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` incoming call records; no order is requested."""
    records = exports.csv_records(call_lines(spark, table_dir))
    return preview(incoming_calls(records), n)
