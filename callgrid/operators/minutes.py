"""Per-minute and per-weekday call reports over call spans or records.

Input is any DataFrame with a start and an end ``timestamp_ntz`` column.
A call's grid is every whole minute from its start's minute to the minute
after its end's minute (see ``functions.minute_grid``).  Expanding the grid
is a narrow ``Generate`` inside whole-stage codegen; counting runs as a
partial aggregate in every task before the single shuffle, so the shuffle
carries at most one row per task and minute however hot a minute is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from callgrid.functions.timegrid import (
    duration_seconds,
    grid_size,
    minute_after,
    minute_floor,
    one_minute,
    weekday_label,
    weekday_number,
)
from callgrid.operators.ranking import top_k, top_k_per_group


def by_load() -> tuple:
    """Most grids first, ties by the earlier minute."""
    return (F.col("n_calls").desc(), F.col("minute_ts").asc())


def expand_minutes(df: DataFrame, *keep: str, start: str = "start_time",
                   end: str = "end_time", out: str = "minute_ts") -> DataFrame:
    """One row per input row and minute of its grid; empty grids give no row.

    The grid's first and last minutes are projected first, so the generators
    read them instead of recomputing them.  A grid is cut into stretches of a
    day, and each into its minutes, so a call of many years needs no array of
    all its minutes.
    """
    return _each_minute(df.select(*keep, minute_floor(start).alias("_lo"), minute_after(end).alias("_hi")), out, *keep)


def _each_minute(bounds: DataFrame, out: str, *keep: str) -> DataFrame:
    """Every minute from ``_lo`` to ``_hi``, both included."""
    days = F.when(F.col("_hi") >= F.col("_lo"),
                  F.sequence(F.col("_lo"), F.col("_hi"), F.expr("INTERVAL 1 DAY")))
    stretches = bounds.select(*keep, "_hi", F.explode(days).alias("_from"))
    last = F.least(F.col("_from") + F.expr("INTERVAL '0 23:59' DAY TO MINUTE"), F.col("_hi"))
    return stretches.select(*keep, F.explode(F.sequence("_from", last, one_minute())).alias(out))


def minute_histogram(df: DataFrame, *group: str, start: str = "start_time",
                     end: str = "end_time") -> DataFrame:
    """How many grids hold each minute (``minute_ts``, ``n_calls``), per group."""
    expanded = expand_minutes(df, *group, start=start, end=end)
    return expanded.groupBy(*group, "minute_ts").agg(F.count(F.lit(1)).alias("n_calls"))


def busiest_minutes(df: DataFrame, k: int = 10, start: str = "start_time",
                    end: str = "end_time") -> DataFrame:
    """The ``k`` minutes held by most grids, ties broken by the earlier minute."""
    return top_k(minute_histogram(df, start=start, end=end), k, *by_load())


def busiest_minutes_per_group(df: DataFrame, group: str, k: int = 10,
                              start: str = "start_time", end: str = "end_time") -> DataFrame:
    """Per value of ``group`` (null a group of its own), its ``k`` busiest minutes
    ranked 1..k: ``group, rank, minute_ts, n_calls``."""
    hist = minute_histogram(df, group, start=start, end=end)
    ranked = top_k_per_group(hist, [group], by_load(), k)
    return ranked.select(group, "rank", "minute_ts", "n_calls")


def busiest_minute_per_date(histogram: DataFrame) -> DataFrame:
    """Per calendar date of ``minute_ts``, the minute with the highest count.

    Ties go to the earlier minute.  Uses a per-date ``min_by`` over the key
    (-n_calls, minute_ts), a plain aggregate with partial aggregation, so no
    date's minutes are sorted or gathered in one place.
    """
    key = F.struct((-F.col("n_calls")).alias("neg_calls"), F.col("minute_ts"))
    best = (histogram.groupBy(F.to_date("minute_ts").alias("minute_date"))
            .agg(F.min_by(F.struct("minute_ts", "n_calls"), key).alias("best")))
    return best.select("minute_date", "best.minute_ts", "best.n_calls")


def calls_per_weekday(df: DataFrame, *group: str, ts: str = "start_time") -> DataFrame:
    """Calls per weekday of ``ts``: ``dow`` (1 = Sunday), ``day``, ``n_calls``.

    Weekdays without calls are absent; a call crossing midnight counts on
    its start's day.  Rows come in calendar order from Sunday.
    """
    counts = (df.groupBy(weekday_number(ts).alias("dow"), *group)
              .agg(F.count(F.lit(1)).alias("n_calls")))
    return (counts.select("dow", weekday_label("dow").alias("day"), *group, "n_calls")
            .orderBy("dow", *group))


def calls_per_date(df: DataFrame, ts: str = "start_time") -> DataFrame:
    """Calls per calendar date of ``ts`` with its weekday."""
    counts = (df.groupBy(F.to_date(ts).alias("call_date"))
              .agg(F.count(F.lit(1)).alias("n_calls")))
    dow = weekday_number("call_date")
    return counts.select("call_date", dow.alias("dow"), weekday_label(dow).alias("day"),
                         "n_calls")


def minute_load_by_weekday_hour(df: DataFrame, start: str = "start_time",
                                end: str = "end_time") -> DataFrame:
    """Expanded grid minutes per weekday and hour of the minute itself."""
    expanded = expand_minutes(df, start=start, end=end)
    counts = (expanded.groupBy(weekday_number("minute_ts").alias("dow"),
                               F.hour("minute_ts").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n_call_minutes")))
    return counts.select("dow", weekday_label("dow").alias("day"), "hour", "n_call_minutes")


def calls_and_minutes_per_group(df: DataFrame, group: str, start: str = "start_time",
                                end: str = "end_time") -> DataFrame:
    """Per value of ``group``: calls and the sum of their grid sizes.

    Grid sizes are computed arithmetically, so no row is expanded.
    """
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.sum(grid_size(start, end)).cast("bigint").alias("n_grid_minutes"),
    )


def concurrency_histogram(df: DataFrame, start: str = "start_time",
                          end: str = "end_time") -> DataFrame:
    """Calls in progress per minute: ``minute_ts, n_calls``.

    A call is in progress from its start's minute to its end's minute, both
    included, so unlike the grid there is no extra minute after the end;
    reversed spans count nowhere.  Comparing the two shows how much the grid
    widens the per-minute load.
    """
    bounds = df.select(minute_floor(start).alias("_lo"), minute_floor(end).alias("_hi"))
    return _each_minute(bounds, "minute_ts").groupBy("minute_ts").agg(F.count(F.lit(1)).alias("n_calls"))


def duration_percentiles_per_group(df: DataFrame, group: str, start: str = "start_time",
                                   end: str = "end_time", accuracy: int = 10000) -> DataFrame:
    """Per value of ``group``: calls, median, 95th percentile and longest duration.

    Percentiles come from mergeable quantile summaries (rank error about
    ``1 / accuracy`` of a group's calls), so a group of any size costs a
    bounded summary per task; durations are in seconds, reversed spans negative.
    """
    durations = df.select(group, duration_seconds(start, end).alias("_d"))
    summary = durations.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.percentile_approx("_d", [0.5, 0.95], accuracy).alias("_q"),
        F.max("_d").alias("max_sec"),
    )
    return summary.select(group, "n_calls", F.col("_q")[0].alias("median_sec"),
                          F.col("_q")[1].alias("p95_sec"), "max_sec")
