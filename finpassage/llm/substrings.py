"""Exact byte-level dedup with suffix arrays.

A byte string that an earlier document already has is removed from later ones. Documents first
meet at anchors, which settles everything but the ends of shared passages. The text around
those ends goes into suffix arrays, one per block; neighbours with a long common prefix are the
repeats of the block, and blocks compare one entry for each different prefix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpassage.llm import repeats
from finpassage.llm.hashing import BYTE_VALUES
from finpassage.llm.suffixes import suffix_array
from finpassage.session import cut_lineage

GRAM = 20
BYTES_PER_ANCHOR = 16
#: Bytes of text in one suffix array.
ARRAY_BYTES = 1 << 21


def _byte_values(data: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)]


def _pack(texts: DataFrame) -> DataFrame:
    """Texts compressed one by one, which makes them half as large to shuffle as Spark's own codec does."""
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [text.as_py().encode("utf-8", "replace") for text in batch.column("text")]
            packed = [pa.compress(text, codec="zstd", asbytes=True) for text in data]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(text) for text in data], pa.int64()), pa.array(packed, pa.binary()),
                 batch.column("carried")], ["id", "n_bytes", "packed", "carried"])

    carried = texts.schema["carried"].dataType.simpleString()
    return texts.mapInArrow(compress, f"id long, n_bytes long, packed binary, carried {carried}")


def _unpack(batch: pa.RecordBatch) -> Iterator[bytes]:
    for size, packed in zip(batch.column("n_bytes").to_pylist(), batch.column("packed")):
        yield pa.decompress(packed.as_py(), decompressed_size=size, codec="zstd", asbytes=True) if size else b""


def _array_rows(pieces: list[tuple[int, bytes, np.ndarray]], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Repeats among pieces of text (owner, bytes, hashes of its windows) by their suffix array."""
    text = np.frombuffer(b"".join(data for _, data, _ in pieces), dtype=np.uint8)
    owners, keys = np.full(len(text), -1), np.zeros(len(text), dtype=np.uint64)
    inside, at = np.zeros(len(text), dtype=bool), 0
    for owner, data, hashes in pieces:
        owners[at:at + len(hashes)], keys[at:at + len(hashes)] = owner, hashes
        inside[at:at + len(hashes)] = True  # later suffixes of a piece are too short or belong to the next
        at += len(data)
    array, common = suffix_array(text, length)
    group = np.cumsum(~common)[inside[array]]
    array = array[inside[array]]
    return repeats.block_rows(keys[array], owners[array], np.flatnonzero(np.diff(group, prepend=-1)), False, buckets)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Every document without the bytes that an earlier document already has.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a document with
    a smaller id; texts are taken as UTF-8 and strings are judged on the input. Returns one row
    per input row: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_text`` (the remaining bytes; parts of cut characters are left out) and
    ``kept_sha256`` (of the remaining bytes). A null text is empty. Rows with a null id are
    returned whole and aren't compared with others; rows that share an id don't count as earlier.
    Columns named in ``carry`` come along in a struct ``carried``.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.struct(*(carry or [F.lit(0)])).alias("carried"))
    named = texts.select("id", "text").where(F.col("id").isNotNull() & (F.octet_length("text") >= length))
    buckets = repeats.bucket_count(named, BYTES_PER_ANCHOR)
    first = cut_lineage(repeats.shared_segments(named, _byte_values, length, GRAM, False, buckets))
    repeats.drop_unused_shuffles(docs.sparkSession)

    packed = _pack(texts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, size = [], 0
        for batch in batches:
            for owner, data, opened in zip(batch.column("id").to_pylist(), _unpack(batch), batch.column("open")):
                for at, keys in repeats.opened_windows(_byte_values(data), length, GRAM, repeats.as_keys(opened.as_py())):
                    edges = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                    for a, b in zip(edges.tolist(), [*edges[1:].tolist(), len(at)]):
                        pieces.append((owner, data[at[a]:at[b - 1] + length], keys[a:b]))
                        size += b - a + length
                        if size >= ARRAY_BYTES:
                            yield from _array_rows(pieces, length, buckets)
                            pieces, size = [], 0
        if pieces:
            yield from _array_rows(pieces, length, buckets)

    parted = first.where(F.length("open") > 0).select("id", "open")
    windows = repeats.meet(packed.where("id is not null").join(parted, "id").mapInArrow(compare, repeats.ROWS), False, False, buckets)
    single = windows.select("id", F.col("shared").alias("single"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, shared, one in zip(_unpack(batch), batch.column("shared"), batch.column("single")):
                whole, windows = repeats.as_keys(shared.as_py()), repeats.as_keys(one.as_py())
                kept, removed, spans = data, 0, 0
                if len(whole) or len(windows):
                    gone = repeats.shared_windows(_byte_values(data), length, GRAM, whole, windows)
                    kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                    removed, spans = int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((len(data), removed, spans, kept.decode("utf-8", "ignore"), hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 *(pa.array(c, pa.string()) for c in columns[3:]), batch.column("carried")],
                ["id", "n_bytes", "n_removed", "n_spans", "kept_text", "kept_sha256", "carried"])

    found = first.select("id", "shared").join(single, "id", "left")
    result = packed.join(found, "id", "left").mapInArrow(cut, (
        "id long, n_bytes long, n_removed long, n_spans long, kept_text string, kept_sha256 string, "
        f"carried {texts.schema['carried'].dataType.simpleString()}")).withColumnRenamed("id", id_col)
    return result if carry else result.drop("carried")
