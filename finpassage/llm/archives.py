"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC record is one header line followed by as many bytes as the line declares. Version 1
lines have 5 fields, version 2 lines 10; the file's version block says which. The converter
gives each record the identifier, timestamp, type and digest that WARC asks for, and stores
repeated payloads once: later copies become revisit records that refer to the first.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields after the URL, by ARC version; the last is the length of what follows the line.
ARC_FIELDS = {1: ("ip", "date", "mime", "length"),
              2: ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length")}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
#: Archives are split after so many records, so that reading them spreads over many tasks.
RECORDS_PER_FILE = 2_000
#: Records are handed on whenever their payloads reach so many bytes.
BATCH_BYTES = 1 << 25


@dataclass
class ArcRecord:
    url: str
    header: dict[str, str]
    content: bytes

    @property
    def payload_start(self) -> int:
        """Where the payload begins: after the HTTP headers, if there are any."""
        if not self.content.startswith(b"HTTP/"):
            return 0
        ends = [at + len(gap) for gap in (b"\r\n\r\n", b"\n\n") if (at := self.content.find(gap)) >= 0]
        return min(ends, default=len(self.content))


def read_arc_record(stream: io.BufferedIOBase, version: int) -> ArcRecord | None:
    """The next record of an ARC stream; None at its end.

    Fields are taken from the right, because URLs of old crawls may hold spaces or be blank.
    """
    line = stream.readline()
    while line in (b"\n", b"\r\n"):
        line = stream.readline()
    if not line:
        return None
    names = ARC_FIELDS[version]
    parts = line.decode("utf-8", "replace").rstrip().rsplit(" ", len(names))
    if len(parts) != len(names) + 1 or not parts[-1].isdigit():
        raise ValueError(f"not a version {version} ARC header line: {line[:200]!r}")
    header = dict(zip(names, parts[1:]))
    content = stream.read(int(header["length"]))
    if len(content) < int(header["length"]):
        raise ValueError(f"ARC record of {parts[0]} is cut short")
    return ArcRecord(parts[0], header, content)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of ARC files: ``record_key`` (file and number), ``version`` and raw ``record``.

    The version block at the head of each file isn't returned.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                data = content.as_py()
                stream = io.BytesIO(data)
                block = read_arc_record(stream, 1)
                version, rows, start = int(block.content.split(None, 1)[0]), [], stream.tell()
                while read_arc_record(stream, version):
                    rows.append(data[start:stream.tell()].lstrip(b"\r\n"))
                    start = stream.tell()
                yield pa.RecordBatch.from_pydict({
                    "record_key": pa.array([f"{name}#{i}" for i in range(len(rows))], pa.string()),
                    "version": pa.array([version] * len(rows), pa.int32()), "record": pa.array(rows, pa.binary())})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split, "record_key string, version int, record binary")


def _record_id(key: object, url: str, date: str) -> str:
    """The same record gets the same identifier on every run, so a task can be repeated."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{key} {date} {url}')}>"


def _warc_date(date: str) -> str:
    """ARC's yyyyMMddHHmmss, or its beginning, as an ISO time."""
    digits = (re.sub(r"\D", "", date) + "00000101000000"[len(re.sub(r"\D", "", date)):])[:14]
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"


def to_warc(arc: ArcRecord, key: object, first: object = None) -> bytes:
    """The WARC record of an ARC record; ``first`` is the key of an earlier one with the same payload.

    The last line end of the record is left to the writer. A revisit keeps its HTTP headers
    and leaves out the payload.
    """
    start = arc.payload_start
    payload = memoryview(arc.content)[start:]
    http = arc.content.startswith(b"HTTP/")
    block = arc.content if first is None else arc.content[:start]
    kind = "revisit" if first is not None else "response" if http else "resource"
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": _record_id(key, arc.url, arc.header["date"]),
        "WARC-Target-URI": arc.url, "WARC-Date": _warc_date(arc.header["date"]),
        "WARC-IP-Address": arc.header["ip"], "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Source-Key": key, "Payload-Length": len(payload)}
    if first is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "Refers-To-Source-Key": first}
    fields |= {"Content-Type": "application/http; msgtype=response" if http else arc.header["mime"],
               "Content-Length": len(block)}
    head = "WARC/1.0\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r"


def convert(records: DataFrame, folder: str, key_col: str = "record_key") -> None:
    """Write ARC records as gzipped WARC files into a new folder.

    ``records`` has a key, the ARC ``version`` and the raw ``record``. Among records with
    equal payloads of at least ``LEAST_REVISIT_BYTES``, the one with the smallest key keeps
    the payload and the others become revisits. Rows without a key or a record are left out.
    Payloads are only compared by digest, so no payload is shuffled to find copies.
    """
    rows = records.select(F.col(key_col).alias("key"), "version", "record").where(
        F.col("key").isNotNull() & F.col("record").isNotNull())
    kind = rows.schema["key"].dataType.simpleString()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for version, record in zip(batch.column("version").to_pylist(), batch.column("record")):
                arc = read_arc_record(io.BytesIO(record.as_py()), version)
                payload = memoryview(arc.content)[arc.payload_start:]
                found.append(hashlib.sha256(payload).digest() if len(payload) >= LEAST_REVISIT_BYTES else None)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.binary())], ["key", "digest"])

    payloads = rows.mapInArrow(digests, f"key {kind}, digest binary").dropna()
    copied = payloads.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    # A key that stands for several payloads keeps one entry per payload.
    revisits = (payloads.join(copied, "digest").where("key <> first").groupBy("key")
                .agg(F.collect_set(F.struct("digest", "first")).alias("copies")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, version, record, copies in zip(batch.column("key").to_pylist(), batch.column("version").to_pylist(),
                                                    batch.column("record"), batch.column("copies").to_pylist()):
                arc = read_arc_record(io.BytesIO(record.as_py()), version)
                first = None
                if copies:
                    digest = hashlib.sha256(memoryview(arc.content)[arc.payload_start:]).digest()
                    first = next((c["first"] for c in copies if c["digest"] == digest), None)
                found.append(to_warc(arc, key, first))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["warc"])

    # The text writer stores the bytes as they are and ends each record with the last line feed.
    (rows.join(revisits, "key", "left").mapInArrow(write, "warc binary").select(F.col("warc").cast("string"))
     .write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder, compression="gzip"))


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of gzipped WARC files: headers as a map, digest and length of the payload, and the payload.

    Digest and length are computed from the payload read; for a revisit, which has none,
    they are those its header declares. A record that is cut short is an error. Files are
    decompressed record by record, so a file may hold more than fits in memory.
    """
    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.map_(pa.string(), pa.string())), pa.array(columns[1], pa.string()),
             pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary())],
            ["header", "payload_digest", "payload_bytes", "payload"])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                stream, rows, held = gzip.open(io.BytesIO(content.as_py())), [], 0
                while line := stream.readline():
                    if not line.startswith(b"WARC/"):
                        raise ValueError(f"not a WARC record: {line[:200]!r}")
                    header = {}
                    while (line := stream.readline()).strip():
                        name, _, value = line.decode("utf-8", "replace").partition(":")
                        header[name] = value.strip()
                    block = stream.read(int(header["Content-Length"]))
                    if len(block) < int(header["Content-Length"]) or stream.read(4) != b"\r\n\r\n":
                        raise ValueError(f"WARC record {header.get('WARC-Record-ID')} is cut short")
                    arc = ArcRecord("", {}, block)
                    payload = block[arc.payload_start:]
                    if header["WARC-Type"] == "revisit":
                        digest, size = header["WARC-Payload-Digest"].partition(":")[2], int(header["Payload-Length"])
                    else:
                        digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
                    rows.append((list(header.items()), digest, size, payload if with_payload else None))
                    held += len(payload) if with_payload else 0
                    if held >= BATCH_BYTES:
                        yield to_batch(rows)
                        rows, held = [], 0
                yield to_batch(rows)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(parse, "header map<string,string>, payload_digest string, payload_bytes long, payload binary")
