"""Small tables in the stored layout, written to a folder for a test.

All rows are made up for the tests.  They hold the cases that reports must get
right: a repeated call, a call over midnight, reversed and zero-length calls, a tie
at tenth place, repeated and null keys, prices of exactly the threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LANDED = dt.datetime(2025, 3, 3, 2, 0, 0)
EXPORT = "exports/2025-03-02/switch-001-001.csv"

CALL_SAMPLE = [
    "starttime,endtime,source,direction",
    "2025-02-28 23:58:10,2025-02-28 23:59:05,NORTH GATE,IN",
    "2025-02-28 23:58:10,2025-02-28 23:59:05,NORTH GATE,IN",  # repeated
    "2025-02-28 23:59:30,2025-03-01 00:01:00,SOUTH GATE,OUT",  # over midnight
    "2025-03-01 08:00:00,2025-03-01 08:00:00,SOUTH GATE,OUT",  # zero length
    "2025-03-01 08:05:00,2025-03-01 08:04:10,WEST,IN",  # reversed, one minute left
    "2025-03-01 09:30:00,2025-03-01 09:20:00,WEST,OUT",  # reversed, no minute left
    "2025-03-02 12:00:30,2025-03-02 12:03:00,EAST,in",
]

CALL_LINES_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("landed_at", TimestampNTZType()),
    StructField("line_no", IntegerType()), StructField("line", StringType()),
])
SUBSCRIBERS_SCHEMA = StructType([
    StructField("subscriber_id", LongType()),
    StructField("tarif", StructType([StructField("name", StringType()),
                                     StructField("tarif", IntegerType())])),
])
LOCATIONS_SCHEMA = StructType([StructField("subscriber_id", LongType()),
                               StructField("location", StringType())])
LISTINGS_SCHEMA = StructType([StructField("street", StringType()), StructField("zip", LongType()),
                              StructField("price", IntegerType())])
ZIP_SCHEMA = StructType([StructField("zip", LongType()), StructField("price_index", DoubleType())])
MENU_SCHEMA = StructType([StructField("kind", StringType()), StructField("price", DoubleType())])
ORDER_SCHEMA = StructType([StructField("order_id", LongType()), StructField("line_no", IntegerType()),
                           StructField("kind", StringType()), StructField("price", DoubleType())])
PEOPLE_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", IntegerType()),
                            StructField("line", StringType())])

SUBSCRIBERS = [(11, ("Ada", 1)), (11, ("ada", 2)), (12, ("Bo", 3)), (13, None)]
LOCATIONS = [(11, "Pier"), (11, "Pier"), (12, "Hill"), (None, "Cave"), (99, "Moor")]
LISTINGS = [("Low Road", 70, 15), ("Low Road", 70, 16), ("High Road", 70, None), (None, 71, 15),
            ("No Zip", None, 40), ("Twin", 72, 20), ("Twin", 72, 20)]
ZIPS = [(70, 1.5), (71, None), (72, 2.5), (73, 3.5)]
MENU = [("Fish", 2.25), ("Bean", 2.25), ("Egg", None), ("Plum", 4.0)]
ORDERS = [(1, 1, "Fish", 2.25), (1, 2, "fish", 2.25), (1, 3, "Fish", 2.25), (2, 1, None, None),
          (2, 2, "Fish", 2.0)]
PEOPLE = ['{"name":"Kim","age":41}', '{"age":17,"name":"Lou"}', '{"name":null}']


def write_samples(spark: SparkSession, folder: str, call_lines: list[str] | None = None) -> str:
    """Write every sample table as ``folder/<table>.parquet``; returns ``folder``."""
    lines = CALL_SAMPLE if call_lines is None else call_lines
    tables = {
        "call_lines": ([(EXPORT, LANDED, i + 1, text) for i, text in enumerate(lines)],
                       CALL_LINES_SCHEMA),
        "subscribers": (SUBSCRIBERS, SUBSCRIBERS_SCHEMA),
        "subscriber_locations": (LOCATIONS, LOCATIONS_SCHEMA),
        "listings": (LISTINGS, LISTINGS_SCHEMA),
        "zip_index": (ZIPS, ZIP_SCHEMA),
        "menu": (MENU, MENU_SCHEMA),
        "taco_order_lines": (ORDERS, ORDER_SCHEMA),
        "people_json": ([("people/batch-000-0000.json", i + 1, t) for i, t in enumerate(PEOPLE)],
                        PEOPLE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
