"""Calls expected per hour, from the weekly pattern of the weeks before."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from callgrid.functions.timegrid import hour_floor
from callgrid.plans.calls import parse_call_spans
from callgrid.session import fresh_dir

log = logging.getLogger(__name__)

HOUR = dt.timedelta(hours=1)
WEEK = 7 * 24


@dataclass
class HourlyForecast:
    """Forecasts next to true counts, and how far off they and a plain repetition are."""

    hours: DataFrame
    error: float
    error_of_week_before: float


def seasonal_forecast(counts: DataFrame, first: dt.datetime, begin: dt.datetime, end: dt.datetime,
                      n_weeks: int = 8) -> DataFrame:
    """``hour_start`` and ``forecast`` for every hour from ``begin`` up to ``end``.

    ``counts`` has ``hour_start`` and ``n_calls`` of hours with calls; hours since ``first``
    that are not there had none.  Only hours before ``begin`` are used.  The forecast is the
    median count at the same weekday and hour in up to ``n_weeks`` weeks, so a burst in one
    week moves it little.  Where no such hour is known it is 0.
    """
    spark, n_hours = counts.sparkSession, (end - begin) // HOUR
    hour = F.lit(begin).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("id"))
    weeks_ahead = F.floor(F.col("id") / WEEK).cast("int")
    earlier = F.sequence(weeks_ahead + 1, weeks_ahead + n_weeks)
    past = (spark.range(n_hours).select("id", hour.alias("target"), F.explode(earlier).alias("weeks"))
            .withColumn("hour_start", F.col("target") - F.make_dt_interval(F.col("weeks") * 7)))
    known = (F.col("hour_start") >= F.lit(first).cast("timestamp_ntz"))
    return (past.join(counts, "hour_start", "left").groupBy(F.col("target").alias("hour_start"))
            .agg(F.coalesce(F.median(F.when(known, F.coalesce("n_calls", F.lit(0)))), F.lit(0.0)).alias("forecast")))


def forecast_last_week(spans: DataFrame, held_out_days: int = 7) -> HourlyForecast | None:
    """Forecast the last days of ``spans`` from the calls that start before them.

    The last day is that of the latest start.  None if there are no calls.
    """
    spark = spans.sparkSession
    path = fresh_dir(spark, "calls-per-hour")
    # One row per hour, however many calls there are.
    spans.groupBy(hour_floor("start_time").alias("hour_start")).agg(F.count(F.lit(1)).alias("n_calls")).write.parquet(path)
    counts = spark.read.parquet(path)
    first, last = counts.agg(F.min("hour_start"), F.max("hour_start")).first()
    if last is None:
        return None
    end = dt.datetime.combine(last.date(), dt.time()) + dt.timedelta(days=1)
    begin = end - dt.timedelta(days=held_out_days)
    forecast = seasonal_forecast(counts, first, begin, end)
    week_before = seasonal_forecast(counts, first, begin, end, n_weeks=1).withColumnRenamed("forecast", "repeated")
    hours = forecast.join(counts, "hour_start", "left").select(
        "hour_start", F.coalesce("n_calls", F.lit(0)).alias("n_calls"), "forecast")
    off = lambda name: F.sum(F.abs(F.col(name) - F.col("n_calls")))
    error, repeated = hours.join(week_before, "hour_start").agg(off("forecast"), off("repeated")).first()
    log.info("summed error %.1f, of repeating the week before %.1f", error, repeated)
    return HourlyForecast(hours, error, repeated)


def forecast_calls_per_hour(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each hour of the last week with its true number of calls and the one expected beforehand."""
    report = forecast_last_week(parse_call_spans(spark, table_dir))
    if report is None:
        return spark.createDataFrame([], "hour_start timestamp_ntz, n_calls bigint, forecast double")
    return report.hours
