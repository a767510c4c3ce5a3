"""Column expressions shared by the reports: time grids, weekdays, line tests."""

from callgrid.functions.lines import (
    bad_reason,
    export_file_date,
    is_blank,
    is_header,
    line_kind,
    strip_cr,
)
from callgrid.functions.tarifs import TARIF_NAMES, tarif_name
from callgrid.functions.timegrid import (
    DAY_LABELS,
    add_minutes,
    duration_seconds,
    grid_size,
    minute_after,
    minute_floor,
    minute_grid,
    parse_time,
    weekday_label,
    weekday_number,
)

__all__ = [
    "DAY_LABELS", "TARIF_NAMES", "add_minutes", "bad_reason", "duration_seconds", "export_file_date",
    "grid_size", "is_blank", "is_header", "line_kind", "minute_after",
    "minute_floor", "minute_grid", "parse_time", "strip_cr", "tarif_name",
    "weekday_label", "weekday_number",
]
