"""File readers on small made-up files, and the line-table CSV reading."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from callgrid.sources import csv_records, files

# Made-up export file: CRLF endings, a blank line, a header repeated mid-file,
# a quoted label holding a comma, a partial time, a missing end and extra fields.
EXPORT = (
    "starttime,endtime,source,direction\r\n"
    '2025-03-03 10:00:00.5,2025-03-03T10:01:00,"HUB, WEST",IN\r\n'
    "\r\n"
    "starttime,endtime,source,direction\r\n"
    "2025-03-03 10:02:00,2025-03-03 1,DESK,in\r\n"
    "2025-03-03 10:03:00,,CORE ,OUT,extra\r\n"
    "2025-03-03 10:04:00\r\n"
)


def _write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="sources-test-")
    Path(folder, name).write_bytes(text.encode())
    return folder


def test_text_reader_keeps_every_line(spark):
    folder = _write(EXPORT, "a.csv")
    values = [r.value for r in files.read_lines(spark, folder).collect()]
    assert values == EXPORT.replace("\r\n", "\n").rstrip("\n").split("\n")


def test_csv_reader(spark):
    folder = _write(EXPORT, "a.csv")
    rows = [tuple(r) for r in files.read_calls_csv(spark, folder).collect()]
    t = dt.datetime
    assert rows == [
        (t(2025, 3, 3, 10, 0, 0, 500000), t(2025, 3, 3, 10, 1), "HUB, WEST", "IN"),
        (None, None, "source", "direction"),
        (t(2025, 3, 3, 10, 2), None, "DESK", "in"),
        (t(2025, 3, 3, 10, 3), None, "CORE ", "OUT"),
        (t(2025, 3, 3, 10, 4), None, None, None),
    ]


def test_line_table_csv_reading_matches_file_reader(spark):
    folder = _write(EXPORT, "a.csv")
    lines = [("exports/a.csv", i + 1, text)
             for i, text in enumerate(EXPORT.split("\n")[:-1])]
    table = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    assert (sorted(map(tuple, csv_records(table).collect()), key=repr)
            == sorted(map(tuple, files.read_calls_csv(spark, folder).collect()), key=repr))


def test_people_reader(spark):
    # Made-up people lines: escapes, missing and null fields, a truncated object.
    text = "\n".join([
        '{"name":"Andy", "age":30}',
        '{"age":19, "job":"Dev", "name":"J\\u00fcrg"}',
        '',
        '{"name":null}',
        '{"name":"Trunc", "ag',
        '   ',
        '{"name":"Old", "age":250}',
    ]) + "\n"
    folder = _write(text, "p.json")
    rows = sorted(map(tuple, files.read_people_json(spark, folder).collect()), key=repr)
    assert rows == sorted([
        ("Andy", 30, None, None),
        ("Jürg", 19, "Dev", None),
        (None, None, None, None),
        (None, None, None, '{"name":"Trunc", "ag'),
        ("Old", 250, None, None),
    ], key=repr)
