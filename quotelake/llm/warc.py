"""Web archives (WARC 1.1) as a Spark data source, and crawls written to them.

``format("warc")`` writes one archive per task and reads archives by groups of files.
A record's headers are parsed first: record-type and other header predicates are pushed
down to the reader, and payloads of unwanted records, or of reads whose schema has no
payload column, are skipped by a seek instead of being read. Archives named ``.warc.gz``,
with a gzip member for each record, are read too, and written with option ``compression``
set to ``gzip``.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from quotelake.llm.scratch import broadcast_if_small, materialize, new_folder

#: Payloads below this size are stored again instead of referring to an earlier copy.
SHORTEST_REVISIT = 100
_PARTITION_BYTES = 128 * 1024**2
_BATCH_BYTES = 16 * 1024**2
_UNFINISHED = ".open"
_SUFFIXES = (".warc", ".warc.gz")

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_KINDS = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path on it; ``s3a`` and ``s3n`` are Spark's names for S3."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def record_bytes(row: dict, date: str) -> bytes:
    """One record: WARC headers, HTTP headers and, unless it is a revisit, the payload."""
    revisit = row["record_type"] == "revisit"
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {name: row[column] for column, name in HEADERS.items()}
    fields |= {"WARC-Date": date, "WARC-Profile": _REVISIT_PROFILE if revisit else None,
               "Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(payload) * (not revisit)}
    lines = [f"{name}: {str(value).replace('%', '%25').replace(chr(13), '%0D').replace(chr(10), '%0A')}"
             for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines]).encode("utf-8", "replace")
    return b"".join((head, b"\r\n\r\n", http, b"" if revisit else payload, b"\r\n\r\n"))


def _header_lines(stream: io.BufferedReader) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def records(stream: io.BufferedReader, wanted: dict[str, set], with_payload: bool) -> Iterator[dict]:
    """The records of one archive whose headers have the ``wanted`` values."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines between records
        head = _header_lines(stream)
        end = stream.tell() + int(head.get("content-length", 0))
        row = {column: head.get(name.lower()) for column, name in HEADERS.items()}
        row = {k: v and v.replace("%0D", "\r").replace("%0A", "\n").replace("%25", "%") for k, v in row.items()}
        if all(row[column] in values for column, values in wanted.items()):
            http = _header_lines(stream) if head.get("content-type", "").startswith("application/http") else {}
            row["payload_bytes"] = int(http.get("content-length", end - stream.tell()))
            row["payload"] = stream.read(end - stream.tell()) if with_payload and row["record_type"] != "revisit" else None
            yield row
        stream.seek(end)


@dataclass
class ArchiveFiles(InputPartition):
    """The archives that one task reads."""

    paths: list[str]


@dataclass
class WrittenArchive(WriterCommitMessage):
    """An archive that a task has finished."""

    path: str


class WarcReader(DataSourceReader):
    """Reads archives below a folder; ``wanted`` holds the pushed header predicates."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.wanted = path, schema, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            column = ".".join(condition.attribute) if isinstance(condition, (EqualTo, In)) else ""
            if column in HEADERS and column not in self.wanted:
                self.wanted[column] = {condition.value} if isinstance(condition, EqualTo) else set(condition.value)
            else:
                yield condition

    def partitions(self) -> list[ArchiveFiles]:
        system, root = file_system(self.path)
        below = system.get_file_info(root)
        files = [below] if below.is_file else system.get_file_info(fs.FileSelector(root, recursive=True))
        found = sorted((f for f in files if f.is_file and f.path.endswith(_SUFFIXES)), key=lambda f: f.path)
        groups, size = [], 0
        for file in found:
            if not groups or size + file.size > _PARTITION_BYTES:
                groups.append(ArchiveFiles([]))
                size = 0
            groups[-1].paths.append(file.path)
            size += file.size
        return groups or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        system, _ = file_system(self.path)
        kinds = pa.schema([(f.name, _KINDS[f.dataType.simpleString()]) for f in self.schema])
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                stream = io.BufferedReader(gzip.GzipFile(fileobj=file) if path.endswith(".gz") else file, 1 << 20)
                for row in records(stream, self.wanted, "payload" in kinds.names):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, kinds)


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive per task; archives appear under their final names on commit."""

    def __init__(self, path: str, compression: str = "none"):
        if compression not in ("none", "gzip"):
            raise ValueError(f"archives are written with compression none or gzip, not {compression}")
        self.path, self.zipped = path, compression == "gzip"
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenArchive:
        system, root = file_system(self.path)
        system.create_dir(root, recursive=True)
        path = f"{root}/{uuid.uuid4().hex}{_SUFFIXES[self.zipped]}{_UNFINISHED}"
        with system.open_output_stream(path, compression=None) as stream:
            for batch in iterator:
                for row in batch.to_pylist():
                    record = record_bytes(row, self.date)
                    stream.write(gzip.compress(record, mtime=0) if self.zipped else record)
        return WrittenArchive(path)

    def commit(self, messages: list[WrittenArchive | None]) -> None:
        system, _ = file_system(self.path)
        for written in filter(None, messages):
            system.move(written.path, written.path.removesuffix(_UNFINISHED))

    def abort(self, messages: list[WrittenArchive | None]) -> None:
        system, _ = file_system(self.path)
        for written in filter(None, messages):
            system.delete_file(written.path)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").save(folder)``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to a folder; write with mode append")
        return WarcWriter(self.options["path"], self.options.get("compression", "none"))


def read_archives(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """Records of all archives below ``path``; leave ``payload`` out of ``columns`` to skip payloads.

    Turns on Spark's filter pushdown to Python data sources for the session.
    """
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(columns).load(path)


def crawl_records(pages: DataFrame) -> DataFrame:
    """One archive record per row of ``pages`` (page_id, url, html); other columns are ignored.

    Of pages with equal payloads of at least 100 bytes the one with the smallest page_id is
    a response and the others revisit it; shorter payloads are all responses. A null html
    is an empty payload. A null page_id gives a record without a usable id, which never is
    what others refer to. Repeated rows are repeated records of one type.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = (pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("target_uri"), payload.alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    copied = (rows.where(F.octet_length("payload") >= SHORTEST_REVISIT).groupBy("digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id"))
    copied = broadcast_if_small(materialize(copied, "copied"))  # the payloads then stay where they are
    again = F.coalesce(F.col("first_id") != F.coalesce("page_id", F.lit(-1)), F.lit(False))
    return rows.join(copied, "digest", "left").select(
        page_urn(F.col("page_id")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(again, page_urn(F.col("first_id"))).alias("refers_to"), F.concat(F.lit("sha256:"), "digest").alias("payload_digest"),
        F.octet_length("payload").cast("long").alias("payload_bytes"), "payload")


def page_urn(page_id):
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def urn_page(urn):
    return F.regexp_extract(urn, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")


def write_archives(records: DataFrame, path: str, compression: str = "none") -> None:
    """Add ``records`` to the archives below ``path``, with ``compression`` none or gzip."""
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").option("compression", compression).mode("append").save(path)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all stored pages to archives, read them back and report what each record holds.

    Sizes and digests of responses are taken from the payloads as read; a revisit has no
    payload and reports the ones its headers carry.
    """
    path = new_folder(spark, "archives")
    write_archives(crawl_records(spark.read.parquet(f"{tables}/pages.parquet")), path)
    stored = F.col("payload").isNotNull()
    return read_archives(spark, path).select(
        urn_page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", urn_page("refers_to").alias("refers_to"))
