"""Web archives (WARC): writing pages as records, and a data source that reads them.

Pages are written as HTTP responses; a page whose payload equals that of an earlier
one becomes a revisit record, which points to it and has no payload.  The reader
plans one task per archive file.  It parses a record's headers first, applies the
filters that Spark pushes down to them, and passes over the payloads of records that
are not wanted.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
)

from callgrid.session import fresh_dir

CRLF = "\r\n"
HTTP_HEADER = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
# Columns of the reader and the header fields they come from.  The length of the
# payload is an extension field, because a revisit record doesn't hold the payload.
HEADERS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
    "payload_length": "x-payload-length",
}


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, as archives write digests."""
    digest = F.sha1(data)
    # Five hexadecimal digits are four in base 32.
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0")
                        for i in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url",
                   html: str = "html", least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every page, in one compressed archive per task.

    Of pages with equal payloads of at least ``least_bytes`` the one with the
    smallest key is written as a response, the others as revisits of it.  A null
    page has an empty payload.  Rows that share the smallest key, and pages
    without a key, are all responses.  White space and control characters are
    left out of URLs.  ``date`` is the time of capture.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("n"),
                        base32_sha1(payload.cast("binary")).alias("digest"))
    first = (rows.where(F.col("n") >= least_bytes).groupBy("digest")
             .agg(F.min("key").alias("first")))
    rows = rows.join(first, "digest", "left")
    revisit = (F.col("n") >= least_bytes) & (F.col("key") != F.col("first"))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(CRLF)), F.lit(""))

    def identifier(column: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), F.col(column).cast("string"), F.lit(">"))

    is_revisit = F.coalesce(revisit, F.lit(False))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        field("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", identifier("key")), field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")),
        field("WARC-Refers-To", F.when(is_revisit, identifier("first"))),
        field("WARC-Profile", F.when(is_revisit, F.lit(SAME_PAYLOAD))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("X-Payload-Length", F.col("n").cast("string")),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", (F.when(is_revisit, 0).otherwise(F.col("n")) + len(HTTP_HEADER))
              .cast("string")),
        F.lit(CRLF + HTTP_HEADER), F.when(is_revisit, "").otherwise(F.col("payload")))
    # Two line ends follow every record.
    (rows.select(record.alias("value")).write.option("lineSep", CRLF * 2)
     .option("compression", "gzip").text(path))


class ArchiveFile(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)


class WarcReader(DataSourceReader):
    """Reads the archives below a path, a file at a time."""

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Takes over conditions that headers decide; Spark keeps the others."""
        for condition in filters:
            name = condition.attribute[0] if hasattr(condition, "attribute") else None
            if name in HEADERS and name != "payload_length" and isinstance(condition, (EqualTo, In)):
                values = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            elif name in HEADERS and isinstance(condition, IsNotNull):
                self.wanted.setdefault(f"{name} given", {True})
            else:
                yield condition

    def partitions(self) -> list[ArchiveFile]:
        system, path = fs.FileSystem.from_uri(self.path)
        files = system.get_file_info(fs.FileSelector(path, recursive=True))
        return [ArchiveFile(f.path) for f in sorted(files, key=lambda f: f.path)
                if f.is_file and not f.base_name.startswith(("_", "."))]

    def is_wanted(self, record: dict) -> bool:
        return all((record[name.removesuffix(" given")] is not None if name.endswith(" given")
                    else record[name] in values) for name, values in self.wanted.items())

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        stream = io.BufferedReader(system.open_input_stream(partition.value, compression=None), 1 << 20)
        if partition.value.endswith(".gz"):
            stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20)
        found, size = [], 0
        with stream:
            for record in records(stream, self.is_wanted, self.with_payload):
                found.append(record)
                size += len(record.get("payload") or "") + 200
                if size > 1 << 24:
                    yield pa.RecordBatch.from_pylist(found, schema=self.schema())
                    found, size = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, schema=self.schema())

    def schema(self) -> pa.Schema:
        fields = [(name, pa.int64() if name == "payload_length" else pa.string()) for name in HEADERS]
        return pa.schema(fields + [("payload", pa.string())] * self.with_payload)


def records(stream: io.BufferedIOBase, is_wanted, with_payload: bool) -> Iterator[dict]:
    """The wanted records of an archive, by their header fields."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        record = {column: fields.get(name) for column, name in HEADERS.items()}
        for name in ("record_id", "refers_to"):
            record[name] = record[name] and record[name].strip("<>")
        record["payload_digest"] = re.sub("^sha1:", "", record["payload_digest"] or "") or None
        record["payload_length"] = record["payload_length"] and int(record["payload_length"])
        left = int(fields.get("content-length", 0))
        wanted = is_wanted(record)
        if wanted and with_payload:
            block, left = stream.read(left), 0
            if fields.get("content-type", "").startswith("application/http"):
                block = block.partition(b"\r\n\r\n")[2]
            is_revisit = record["record_type"] == "revisit"
            record["payload"] = None if is_revisit else block.decode("utf-8", "replace")
        while left and (passed := len(stream.read(min(left, 1 << 20)))):
            left -= passed
        if wanted:
            yield record


class WarcDataSource(DataSource):
    """``spark.read.format("warc")``: one row per record.

    Option ``path`` names a folder of archives, and ``payload`` (``true`` or ``false``)
    says whether a column with the payloads is wanted.  Revisits have a null
    payload.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def with_payload(self) -> bool:
        return self.options.get("payload", "true").lower() == "true"

    def schema(self) -> str:
        fields = [f"{name} {'long' if name == 'payload_length' else 'string'}" for name in HEADERS]
        return ", ".join(fields + ["payload string"] * self.with_payload())

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.with_payload())


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the archives below ``path``.

    Registers the data source and turns on filter pushdown for Python sources in
    the session.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return (spark.read.format("warc").option("path", path)
            .option("payload", str(payload).lower()).load())


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and return what their
    headers say: one row per page with the page's number and that of its response."""
    path = fresh_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    found = read_archives(pages.sparkSession, path, payload=False)

    def number(column: str) -> Column:
        return F.substring_index(column, ":", -1).try_cast("long")

    return found.select(number("record_id").alias("page_id"),
                        F.col("payload_length").alias("payload_bytes"), "payload_digest",
                        "record_type", number("refers_to").alias("refers_to"))
