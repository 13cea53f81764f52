"""Web archives (WARC 1.1) as a Spark data source, and archives of pages without repeated payloads.

Writing: each task writes ``.warc.gz`` files with one gzip member per record; the member's header
tells its length, so that a reader can pass over it. A manifest that is written last lists the
files of the tasks that count, so what a lost or repeated task left behind is never read.

Reading: one partition per file. Conditions on header columns are pushed down. A record's headers
are parsed first; where they do not meet the conditions, or no payload column is asked for, the
rest of the record is passed over without unpacking it.

Call ``register(spark)`` once, then use ``format("warc")``. Files are opened with ``pyarrow.fs``,
so archives may lie in a shared folder or in any store that it knows.
"""

from __future__ import annotations

import datetime
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition,
                                    IsNotNull, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from eventide.llm.tables import joined_to_groups, read_table, written
from eventide.session import work_dir

VERSION = "WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILE_SIZE = 1 << 30  # bytes after which a task begins another file
READ = 1 << 20
ROWS = 500  # records, and
BYTES = 8 << 20  # bytes of payload, handed to Spark at once, about
# Columns that come from one header each.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "warc_date": "warc-date",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_length long, payload binary"


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let conditions reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)`` and ``df.write.format("warc").save(folder)``.

    Reading without the column ``payload`` (name the others in ``.schema``) unpacks no payload.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema.fieldNames())

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to: write with mode('append')")
        return WarcWriter(self.options["path"], schema.fieldNames())


def opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


# Writing


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, folder: str, columns: list[str]):
        self.folder, self.columns = folder, columns

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = opened(self.folder)
        store.create_dir(folder, recursive=True)
        now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        names, out, size = [], None, 0
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or size > FILE_SIZE:
                    if out:
                        out.close()
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, size = store.open_output_stream(f"{folder}/{names[-1]}", compression=None), 0
                size += out.write(packed(record({"warc_date": now} | {k: v for k, v in row.items() if v is not None})))
        if out:
            out.close()
        return Written(names)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        store, folder = opened(self.folder)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{uuid.uuid4().hex}.manifest") as out:
            out.write("\n".join(name for m in messages if m for name in m.files).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Name no file, so that those written are never read."""
        self.commit([])


def record(row: dict) -> bytes:
    """A record's bytes: an HTTP response with its payload, or only its headers where it revisits one."""
    payload = row.get("payload", b"") if row["record_type"] != "revisit" else b""
    length = row.get("payload_length", len(payload))
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode() + payload
    names = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "warc_date": "WARC-Date",
             "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
    lines = [VERSION, *(f"{name}: {' '.join(str(row[column]).split())}" for column, name in names.items() if column in row)]
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def packed(data: bytes) -> bytes:
    """A gzip member whose extra field ``sl`` holds its packed and unpacked length."""
    pack = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS)
    body = pack.compress(data) + pack.flush()
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff"
    total = len(head) + 14 + len(body) + 8
    extra = struct.pack("<H2sHII", 12, b"sl", 8, total & 0xFFFFFFFF, len(data) & 0xFFFFFFFF)
    return head + extra + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


# Reading


@dataclass
class ArchiveFile(InputPartition):
    path: str
    size: int = field(default=0)


class WarcReader(DataSourceReader):
    def __init__(self, folder: str, columns: list[str]):
        self.folder, self.columns = folder, columns
        self.conditions: list[Filter] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if isinstance(condition, (EqualTo, In, IsNotNull, StringStartsWith)) and condition.attribute[0] in HEADERS:
                self.conditions.append(condition)
            else:
                yield condition

    def partitions(self) -> list[ArchiveFile]:
        """One per archive file, the largest first: those that manifests name, and all where there is no manifest."""
        store, folder = opened(self.folder)
        info = store.get_file_info(folder)
        if info.type == fs.FileType.File:
            return [ArchiveFile(folder, info.size)]
        files = {f.base_name: f for f in store.get_file_info(fs.FileSelector(folder, recursive=False)) if f.type == fs.FileType.File}
        manifests = [f.path for name, f in files.items() if name.endswith(".manifest")]
        listed: set[str] = set()
        for path in manifests:
            with store.open_input_stream(path) as manifest:
                listed.update(manifest.read().decode().split())
        found = [ArchiveFile(f.path, f.size) for name, f in files.items()
                 if name.endswith((".warc", ".warc.gz")) and (name in listed or not manifests)]
        return sorted(found, key=lambda f: (-f.size, f.path)) or [ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        kinds = [{"payload": pa.binary(), "payload_length": pa.int64()}.get(c, pa.string()) for c in self.columns]
        rows, size = [], 0
        store, _ = opened(self.folder)
        with store.open_input_file(partition.path) as data:
            for headers, rest in records(data):
                row = {column: headers.get(name) for column, name in HEADERS.items()}
                if not all(met(condition, row) for condition in self.conditions):
                    continue
                if "payload" in self.columns or "payload_length" in self.columns:
                    row["payload_length"], row["payload"] = rest.payload(headers, "payload" in self.columns)
                rows.append([row[c] for c in self.columns])
                size += len(row.get("payload") or b"")
                if len(rows) == ROWS or size > BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], self.columns)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], self.columns)


def met(condition: Filter, row: dict) -> bool:
    """Whether a record's headers meet a condition; as in SQL, a missing one meets none of these."""
    value = row[condition.attribute[0]]
    if value is None or isinstance(condition, IsNotNull):
        return value is not None
    if isinstance(condition, In):
        return value in condition.value
    return value.startswith(condition.value) if isinstance(condition, StringStartsWith) else value == condition.value


class Rest:
    """What follows a record's headers: unpacked only as far as it is asked for."""

    def __init__(self, source: Source, length: int):
        self.source, self.left = source, length

    def take(self, until: bytes) -> bytes:
        """Bytes up to and with ``until``, or all that is left."""
        found = self.source.until(until, self.left)
        self.left -= len(found)
        return found

    def payload(self, headers: dict[str, str], whole: bool) -> tuple[int | None, bytes | None]:
        """The payload's length and, where asked for, its bytes; a revisit has only the length."""
        length = self.left
        if headers.get("content-type", "").startswith("application/http"):
            http = fields(self.take(b"\r\n\r\n"))
            length = int(http["content-length"]) if http.get("content-length", "").isdigit() else self.left
        if headers.get("warc-type") == "revisit" or not whole:
            return length, None
        data, self.left = self.source.exactly(self.left), 0
        return len(data), data


def fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; the first line is no header."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


class Source:
    """The unpacked bytes of one gzip member, or of a plain file, read as they are needed."""

    def __init__(self, data: BinaryIO, packed_data: bytes | None):
        self.data, self.have = data, b""
        self.member = zlib.decompressobj(zlib.MAX_WBITS | 16) if packed_data is not None else None
        self.packed = packed_data or b""

    def more(self) -> bool:
        if self.member is None:
            new = self.data.read(READ)
        else:
            new = b""
            while not new and not self.member.eof:
                self.packed = self.packed or self.data.read(READ)
                if not self.packed:
                    raise EOFError("the archive ends inside a record")
                new = self.member.decompress(self.packed, 16 * 1024 if not self.have else READ)
                self.packed = self.member.unconsumed_tail
        self.have += new
        return bool(new)

    def until(self, mark: bytes, most: int) -> bytes:
        while (at := self.have.find(mark)) < 0 and len(self.have) < most and self.more():
            pass
        size = min(most, at + len(mark) if at >= 0 else len(self.have))
        out, self.have = self.have[:size], self.have[size:]
        return out

    def exactly(self, size: int) -> bytes:
        parts, missing = [], size
        while missing and (self.have or self.more()):
            parts.append(self.have[:missing])
            self.have = self.have[missing:]
            missing -= len(parts[-1])
        if missing:
            raise EOFError("the archive ends inside a record")
        return b"".join(parts)


def records(data: BinaryIO) -> Iterator[tuple[dict[str, str], Rest]]:
    """Each record's headers, with the rest of it, from a plain or packed archive file."""
    place = 0
    while True:
        data.seek(place)
        start = data.read(64 * 1024)
        if not start:
            return
        if start[:2] == b"\x1f\x8b":
            source = Source(data, start)
            size = struct.unpack_from("<I", start, 16)[0] if start[3] == 4 and start[12:14] == b"sl" else 0
        else:
            source, size = Source(data, None), None
            source.have = start
        head = source.until(b"\r\n\r\n", 1 << 24)
        if not head.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {place}")
        headers = fields(head)
        length = int(headers["content-length"])
        yield headers, Rest(source, length)
        if size is None:
            place += len(head) + length + 4
        elif size:
            place += size
        else:  # a member that does not tell its length is unpacked to its end
            while source.more():
                source.have = b""
            place = data.tell() - len(source.member.unused_data)


# Pages


def archive_pages(pages: DataFrame, folder: str, least: int = 1000, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html") -> None:
    """Write one record per page to ``folder``; equal payloads of ``least`` bytes or more are stored once.

    Of pages with such a payload, the one with the largest id is a ``response`` and the others
    ``revisit`` it. All shorter ones are responses. A null payload is empty. Pages that repeat
    the largest id are all responses; pages without an id only revisit, unless none has one.
    """
    register(pages.sparkSession)
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    own = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("target_uri"), payload.alias("payload"))
    own = own.withColumns({"payload_length": F.octet_length("payload").cast("long"), "key": F.sha2("payload", 256)})
    groups = written(own.where(F.col("payload_length") >= least).groupBy("key")
                     .agg(F.count("*").alias("rows"), F.max("page_id").alias("kept_id")).where("rows > 1"), "equal-payloads")
    judged = joined_to_groups(own, groups, "key", "rows")
    revisits = F.col("rows").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept_id"))
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    (judged.select(F.when(revisits, "revisit").otherwise("response").alias("record_type"), name(F.col("page_id")).alias("record_id"),
                   "target_uri", F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
                   F.when(revisits, name(F.col("kept_id"))).alias("refers_to"), "payload_length",
                   F.when(~revisits, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per page of an archive: its payload's length and SHA-1, and which page it revisits.

    Payloads of responses are read and measured; of revisits only the headers are read.
    """
    register(spark)
    page = lambda column: F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    whole = (spark.read.format("warc").load(folder).where("record_type = 'response'")
             .select("record_id", F.length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
                     "record_type", "refers_to"))
    heads = (spark.read.format("warc").schema(SCHEMA.removesuffix(", payload binary")).load(folder).where("record_type = 'revisit'")
             .select("record_id", F.col("payload_length").alias("payload_bytes"),
                     F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type", "refers_to"))
    return whole.unionByName(heads).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def run_archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives and read back from these."""
    folder = work_dir(spark, "page-archives")
    archive_pages(read_table(spark, tables_dir, "pages"), folder)
    return archived_pages(spark, folder)
