"""Readers for export files and for the stored tables."""

from callgrid.sources.exports import (
    call_spans,
    csv_records,
    drop_headers,
    keep_rows,
    parsed_lines,
    quarantine,
    quarantine_of,
    spans_of,
)
from callgrid.sources.files import (
    from_rows,
    read_calls_csv,
    read_json_lines,
    read_lines,
    read_people_json,
)
from callgrid.sources.tables import read_table

__all__ = [
    "call_spans", "csv_records", "drop_headers", "from_rows", "keep_rows",
    "parsed_lines", "quarantine", "quarantine_of", "read_calls_csv", "spans_of", "read_json_lines", "read_lines",
    "read_table",
]
