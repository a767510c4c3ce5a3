"""Reusable DataFrame operators."""

from callgrid.operators.aggregates import (
    collect_by,
    count_above,
    count_by,
    count_rows,
    expand_value_counts,
    sum_above,
    total,
    value_counts_by,
)
from callgrid.operators.joins import join_on, keep_all_left, unmatched
from callgrid.operators.layout import by_hash, by_range, cached, partition_summary
from callgrid.operators.minutes import (
    busiest_minute_per_date,
    busiest_minutes,
    busiest_minutes_per_group,
    calls_and_minutes_per_group,
    calls_per_date,
    calls_per_weekday,
    concurrency_histogram,
    duration_percentiles_per_group,
    expand_minutes,
    minute_histogram,
    minute_load_by_weekday_hour,
)
from callgrid.operators.ranking import preview, top_k, top_k_per_group
from callgrid.operators.shaping import conform, flatten_struct, key_by, map_values

__all__ = [
    "busiest_minute_per_date", "busiest_minutes",
    "busiest_minutes_per_group", "by_hash", "by_range", "cached",
    "calls_and_minutes_per_group", "calls_per_date", "calls_per_weekday",
    "collect_by", "concurrency_histogram", "conform", "duration_percentiles_per_group", "count_above", "count_by", "count_rows",
    "expand_minutes", "expand_value_counts", "flatten_struct", "join_on",
    "keep_all_left", "key_by", "map_values", "minute_histogram",
    "minute_load_by_weekday_hour", "partition_summary", "preview", "sum_above",
    "top_k", "top_k_per_group", "total", "unmatched", "value_counts_by",
]
