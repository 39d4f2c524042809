"""WARC archives as a Spark data source.

Records are compressed one by one, each gzip member naming its own length (the ``sl``
field of the WARC annex on compression).  The reader parses a record's headers first; if
the record is filtered out or its payload isn't asked for, it jumps to the next member.
Archives written without that field are read too, just without the jumps.

    spark.dataSource.register(WarcSource)
    spark.read.format("warc").schema("record_id string, type string").load(folder)
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    In,
    InputPartition,
    WriterCommitMessage,
)

from paneflow.session import full_address

SCHEMA = (
    "type string, record_id string, refers_to string, target_uri string, date string, payload_digest string, "
    "payload_length long, payload binary"
)
#: Columns that come straight from a record's headers.
HEADERS = {
    "type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Files are read together up to this many bytes a task.
TASK_BYTES = 64 << 20


def digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def gzip_member(data: bytes) -> bytes:
    """A gzip member that says how long it is, packed and unpacked."""
    packer = zlib.compressobj(3, zlib.DEFLATED, -15)
    body = packer.compress(data) + packer.flush()
    size = 24 + len(body) + 8
    head = b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(data) & 0xFFFFFFFF)
    return head + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF)


def record(row: dict) -> bytes:
    """One archive record: an HTTP response, or a revisit that holds its headers only."""
    payload = bytes(row["payload"] or b"")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    row = row | {"payload_digest": digest(payload)}
    lines = [f"{name}: {' '.join(str(row[c]).split())}" for c, name in HEADERS.items() if row.get(c) is not None]
    block = http + payload
    if row["type"] == "revisit":
        block = http
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


class _Member:
    """A gzip member that unpacks only as far as it is read."""

    def __init__(self, file, start: int):
        self.file, self.start, self.length = file, start, 0
        file.seek(start)
        self.packed = file.read(1 << 12)
        if self.packed[:4] == b"\x1f\x8b\x08\x04":
            extra = self.packed[12 : 12 + struct.unpack("<H", self.packed[10:12])[0]]
            while len(extra) >= 4:
                name, size = struct.unpack("<2sH", extra[:4])
                if name == b"sl":
                    self.length = struct.unpack("<I", extra[4:8])[0]
                extra = extra[4 + size :]
        self.read_to, self.unpacker, self.data = start + len(self.packed), zlib.decompressobj(31), b""

    def more(self) -> bool:
        """Unpack the next part."""
        if not self.packed and not self.unpacker.eof:
            self.packed = self.file.read(1 << 18)
            self.read_to += len(self.packed)
        if self.unpacker.eof or not self.packed:
            return False
        self.data += self.unpacker.decompress(self.packed)
        self.packed = b""
        return True

    def whole(self) -> bytes:
        parts = [self.data]
        self.data = b""
        while self.more():
            parts.append(self.data)
            self.data = b""
        self.data = b"".join(parts)
        return self.data

    def end(self) -> int:
        """Where the next member starts; without a stated length, the rest is unpacked to know."""
        if self.length:
            return self.start + self.length
        self.whole()
        return self.read_to - len(self.unpacker.unused_data)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(file, size: int, columns: list[str], wanted: dict[str, set]) -> Iterator[tuple]:
    """The ``columns`` of the records whose headers have one of the ``wanted`` values."""
    at = 0
    while at < size:
        member = _Member(file, at)
        while b"\r\n\r\n" not in member.data and member.more():
            pass
        head, _, _ = member.data.partition(b"\r\n\r\n")
        found = _headers(head)
        row = {c: found.get(name.lower()) for c, name in HEADERS.items()}
        if all(row[c] in values for c, values in wanted.items()):
            if "payload" in columns or "payload_length" in columns:
                start = len(head) + 4
                while b"\r\n\r\n" not in member.data[start:] and member.more():
                    pass
                http = member.data[start:].partition(b"\r\n\r\n")[0]
                if http.startswith(b"HTTP/"):
                    row["payload_length"] = int(_headers(http).get("content-length") or 0)
                    start += len(http) + 4
                if "payload" in columns and row["type"] != "revisit":
                    end = len(head) + 4 + int(found.get("content-length") or 0)
                    row["payload"] = member.whole()[start:end]
            yield tuple(row.get(c) for c in columns)
        at = member.end()


@dataclass
class Files(InputPartition):
    paths: list[tuple[str, int]]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns, self.wanted = path, columns, {}

    def pushFilters(self, filters):
        """Take over equality tests on header columns; Spark keeps the others."""
        for test in filters:
            if isinstance(test, EqualTo | In) and len(test.attribute) == 1 and test.attribute[0] in HEADERS:
                values = set(test.value if isinstance(test, In) else [test.value])
                own = self.wanted.setdefault(test.attribute[0], values)
                self.wanted[test.attribute[0]] = own & values
            else:
                yield test

    def partitions(self):
        system, path = _file_system(self.path)
        found = system.get_file_info(fs.FileSelector(path, recursive=True))
        parts, room = [], 0
        for file in sorted(found, key=lambda f: f.path):
            if file.is_file and file.base_name.endswith(".warc.gz"):
                if room < file.size or not parts:
                    parts.append(Files([]))
                    room = TASK_BYTES
                parts[-1].paths.append((file.path, file.size))
                room -= file.size
        return parts or [Files([])]

    def read(self, partition):
        system, _ = _file_system(self.path)
        for path, size in partition.paths:
            with system.open_input_file(path) as file:
                yield from read_records(file, size, self.columns, self.wanted)


@dataclass
class Written(WriterCommitMessage):
    path: str | None


class WarcWriter(DataSourceWriter):
    """Every task writes a file of its own name, which counts once the job commits it."""

    def __init__(self, path: str):
        self.path = path

    def write(self, rows):
        system, path = _file_system(self.path)
        system.create_dir(path)
        name, file = f"{path}/{uuid.uuid4().hex}.part", None
        for row in rows:
            file = file or system.open_output_stream(name)
            file.write(gzip_member(record(row.asDict())))
        if file:
            file.close()
        return Written(name if file else None)

    def commit(self, messages):
        system, _ = _file_system(self.path)
        for message in messages:
            if message and message.path:
                system.move(message.path, message.path.removesuffix(".part") + ".warc.gz")

    def abort(self, messages):
        system, _ = _file_system(self.path)
        for message in messages:
            if message and message.path:
                system.delete_file(message.path)


class WarcSource(DataSource):
    """``format("warc")``: all ``*.warc.gz`` files under a folder."""

    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return WarcReader(self.options["path"], schema.names)

    def writer(self, schema, overwrite):
        return WarcWriter(self.options["path"])


def with_revisits(pages: DataFrame, key: str = "page_id", payload: str = "payload", least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``original``: for a repeated payload of at least ``least_bytes``, the
    smallest key that has it; null on that row itself, and on payloads of their own.

    Only keys and digests are grouped; a payload moves at most once.
    """
    pages = pages.withColumn("digest", F.when(F.octet_length(payload) >= least_bytes, F.sha1(payload)))
    firsts = pages.where("digest is not null").groupBy("digest").agg(F.min(key).alias("original"), F.count("*").alias("n"))
    pages = pages.join(firsts.where("n > 1").drop("n"), "digest", "left").drop("digest")
    return pages.withColumn("original", F.when(F.col("original") != F.col(key), F.col("original")))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id") -> None:
    """Write ``pages`` (key, ``url``, ``payload``, ``original``) as records of archives in ``folder``.

    Null payloads are empty ones.  A row with an ``original`` becomes a revisit of it.
    """
    pages.sparkSession.dataSource.register(WarcSource)
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    rows = pages.select(
        F.when(F.col("original").isNull(), "response").otherwise("revisit").alias("type"),
        name(key).alias("record_id"), name("original").alias("refers_to"), F.col("url").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), "payload",
    )
    rows.write.format("warc").mode("append").save(full_address(pages.sparkSession, folder))


def read_archives(spark, folder: str, columns: str = SCHEMA) -> DataFrame:
    """The records of all archives in ``folder``.  Tests for equality on header columns are
    made before a payload is unpacked; leave ``payload`` out of ``columns`` to skip it."""
    spark.dataSource.register(WarcSource)
    if spark.conf.get("spark.sql.python.filterPushdown.enabled", "false") != "true":
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").schema(columns).load(full_address(spark, folder))


def page_number(record_id) -> "F.Column":
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
