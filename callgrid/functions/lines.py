"""Classification of call export lines as native column expressions.

An export line is one of:

* ``header`` - text starting with ``starttime`` (case-sensitive, first
  character, no trimming); headers repeat mid-file when switches restart;
* ``blank``  - empty or only white space;
* ``call``   - first two comma-separated fields are valid call times
  (quotes are not interpreted, further fields are ignored);
* ``bad``    - anything else, with the first failed test as its reason:
  ``too_few_fields`` (no comma), ``bad_start`` or ``bad_end``.

A carriage return before the newline belongs to the line break, so a
trailing ``\\r`` is removed before any test.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

HEADER_PREFIX = "starttime"

KIND_HEADER = "header"
KIND_BLANK = "blank"
KIND_CALL = "call"
KIND_BAD = "bad"

REASON_BLANK = "blank"
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_START = "bad_start"
REASON_BAD_END = "bad_end"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line) -> Column:
    """The line without one trailing carriage return."""
    line = _col(line)
    return F.when(line.endswith("\r"), F.left(line, F.char_length(line) - 1)).otherwise(line)


def is_header(text, prefix: str = HEADER_PREFIX) -> Column:
    return _col(text).startswith(prefix)


def is_blank(text) -> Column:
    return _col(text).rlike(r"^\s*\z")


def field(text, n: int) -> Column:
    """The n-th (1-based) comma-separated field, quotes not interpreted."""
    return F.split_part(_col(text), F.lit(","), F.lit(n))


def start_text(text) -> Column:
    return field(text, 1)


def end_text(text) -> Column:
    return field(text, 2)


def bad_reason(text, start_time, end_time) -> Column:
    """Why a line is not a call, or null for a call and for a header.

    ``text`` is the line without its trailing carriage return; the times are
    those parsed from its first two fields.
    """
    text = _col(text)
    return (F.when(is_header(text), F.lit(None).cast("string"))
            .when(is_blank(text), F.lit(REASON_BLANK))
            .when(~text.contains(","), F.lit(REASON_TOO_FEW_FIELDS))
            .when(_col(start_time).isNull(), F.lit(REASON_BAD_START))
            .when(_col(end_time).isNull(), F.lit(REASON_BAD_END)))


def line_kind(header, reason) -> Column:
    """``header``, ``blank``, ``call`` or ``bad``, from whether a line is a header
    and its ``bad_reason``."""
    return (F.when(_col(header), F.lit(KIND_HEADER))
            .when(_col(reason).isNull(), F.lit(KIND_CALL))
            .when(_col(reason) == REASON_BLANK, F.lit(KIND_BLANK))
            .otherwise(F.lit(KIND_BAD)))


def export_file_date(file_name) -> Column:
    """The day an export file covers, from ``exports/YYYY-MM-DD/...``."""
    day = F.regexp_extract(_col(file_name), r"(^|/)exports/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 2)
    return F.when(day != "", day.try_cast("date"))
