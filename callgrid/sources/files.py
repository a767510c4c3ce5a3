"""Readers for raw export files: text lines, call CSV and JSON Lines.

Every reader takes a path (a file, a folder or a glob) and returns a lazy
DataFrame; none runs a job except JSON schema inference when no schema is
given.  Gzip files are read transparently but cannot be split, so one
compressed file is one task: prefer many files, or repartition after reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
)

from callgrid.functions.timegrid import parse_time

# Call CSV fields bound by position.  Times are declared as text at the scan
# and parsed by parse_time afterwards: Spark's own timestamp reader is lenient
# (it accepts partial times such as "2025-03-03 1"), while a call time must be
# a complete date-time.
CALL_CSV_SCAN_SCHEMA = StructType([
    StructField("start_time", StringType(), True),
    StructField("end_time", StringType(), True),
    StructField("source", StringType(), True),
    StructField("direction", StringType(), True),
])

# Options shared by the file reader and the line-table parser so that both
# yield the same records: RFC 4180 quoting (a doubled quote inside quotes is a
# literal quote), fields kept untrimmed, bad fields nulled instead of failing.
CALL_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PEOPLE_SCHEMA = StructType([
    StructField("name", StringType(), True),
    StructField("age", LongType(), True),
    StructField("job", StringType(), True),
])

CORRUPT_RECORD = "corrupt_record"


def read_lines(spark: SparkSession, path) -> DataFrame:
    """One row per line of the text files at ``path``; column ``value``.

    Line breaks are ``\\n``, ``\\r\\n`` or ``\\r``; the break is not part of the
    value, headers and malformed lines are kept, blank lines give ``""``.
    """
    return spark.read.text(path)


def type_call_fields(records: DataFrame, *keep: str) -> DataFrame:
    """Turn the text fields of call records into typed columns, after the ``keep`` ones."""
    return records.select(
        *keep,
        parse_time("start_time").alias("start_time"),
        parse_time("end_time").alias("end_time"),
        F.col("source"),
        F.col("direction"),
    )


def read_calls_csv(spark: SparkSession, path, **options) -> DataFrame:
    """Call export CSV files with a header and a declared schema.

    Each file's first line is the header and is skipped; blank lines are
    skipped; every other line is one record, a header repeated mid-file
    included.  Fields bind by position; missing or empty fields are null and
    extra fields are ignored.  ``start_time`` and ``end_time`` are
    ``timestamp_ntz``, null unless the text is a complete, real date-time.
    No inference pass runs over the data.
    """
    reader = (spark.read.schema(CALL_CSV_SCAN_SCHEMA)
              .option("header", "true")
              .options(**CALL_CSV_OPTIONS)
              .options(**options))
    return type_call_fields(reader.csv(path))


def read_json_lines(spark: SparkSession, path, schema: StructType | None = None,
                    corrupt_column: str | None = None,
                    sampling_ratio: float = 1.0) -> DataFrame:
    """JSON Lines files; the schema is inferred when none is given.

    Inference reads the files once before the query; ``sampling_ratio`` below
    1 bounds that pass on large inputs, at the risk of missing fields that
    occur only rarely.  With ``corrupt_column``, a line that is not a JSON
    object keeps its text in that column and has every other field null.
    Blank lines give no row.
    """
    reader = spark.read
    if schema is None and sampling_ratio < 1.0:
        reader = reader.option("samplingRatio", sampling_ratio)
    if schema is not None:
        if corrupt_column and corrupt_column not in schema.fieldNames():
            schema = StructType(schema.fields + [StructField(corrupt_column, StringType(), True)])
        reader = reader.schema(schema)
    if corrupt_column:
        reader = reader.option("mode", "PERMISSIVE").option(
            "columnNameOfCorruptRecord", corrupt_column)
    return reader.json(path)


def read_people_json(spark: SparkSession, path) -> DataFrame:
    """People JSON Lines with a declared schema, malformed lines visible.

    Columns ``name``, ``age``, ``job`` and ``corrupt_record`` (the raw line of
    a malformed object, else null).
    """
    df = read_json_lines(spark, path, PEOPLE_SCHEMA, CORRUPT_RECORD)
    return df.select("name", "age", "job", CORRUPT_RECORD)


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A distributed table from literal rows and an explicit schema.

    An explicit schema keeps 32-bit columns 32-bit; Python inference would
    widen every integer to 64 bits.
    """
    return spark.createDataFrame(rows, schema)
