"""Find stretches that several documents share, without comparing documents in pairs.

Every stretch ("window") of a fixed number of symbols is assigned to its anchor: the gram in it
with the smallest hash. Equal windows have equal anchors, so only documents that share an
anchor can share a window. The windows of one anchor form a segment, and work goes in two rounds:

1. Segments meet at their anchor. Where a whole segment is equal, all its windows are shared.
2. Where segments of one anchor differ, as at the ends of a shared passage, their windows are
   compared one by one.

What travels is blocks of hashes. A block first settles what its own documents share and passes
on one or two entries of each group, so a passage found in a third of all documents stays small.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpassage.llm.hashing import Stretches, mix

#: Sequences are read in pieces of so many windows, to bound memory for very long texts.
PIECE = 1 << 19
#: Hashes in one block.
BLOCK = 1 << 20
#: A bucket gets about so many hashes; there are as many buckets as the input asks for.
BUCKET = 1 << 20
HALF = np.uint64(32)
LOW = np.uint64(0xFFFFFFFF)
ROWS = "bucket int, kind int, keys binary, owners binary, anchors binary"


@dataclass
class Segments:
    """Runs of windows with one anchor: first window, number of windows, and the hashes of the
    whole run and of its anchor. Runs are told apart by all 64 bits of their own hash, so any
    number of different texts can surround one common phrase."""
    start: np.ndarray
    size: np.ndarray
    key: np.ndarray
    anchor: np.ndarray


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of every ``width`` hashes in a row, by their upper 40 bits; the first if equal."""
    places = np.uint64((1 << 24) - 1)
    least, covered = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64), 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return (least & places).astype(np.int64)


def segments(values: np.ndarray, window: int, gram: int) -> Iterator[tuple[Segments, Stretches, int]]:
    """Segments of a sequence piece by piece, with the piece's hashes and its offset."""
    for offset in range(0, len(values) - window + 1, PIECE):
        piece = Stretches(values[offset:offset + PIECE + window - 1])
        grams = piece.grams(gram)
        anchor = _sliding_argmin(grams, window - gram + 1)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        size = np.diff(start, append=len(anchor))
        yield Segments(start, size, piece.hash(start, start + size - 1 + window), grams[anchor[start]]), piece, offset


def _settle(starts: np.ndarray, owners: np.ndarray, anywhere: bool) -> tuple[np.ndarray, np.ndarray]:
    """For entries whose equal ones lie side by side: which are shared, and which to pass on.

    ``starts`` marks the first entry of each group. An entry is shared if another one is equal
    to it or, unless ``anywhere``, if an equal one has a smaller owner.
    """
    sizes = np.diff(starts, append=len(owners))
    if anywhere:
        place = np.arange(len(owners)) - np.repeat(starts, sizes)
        return np.repeat(sizes > 1, sizes), place < 2
    shared = owners > np.repeat(np.minimum.reduceat(owners, starts), sizes) if len(owners) else owners > owners
    return shared, ~shared


def _variants(anchors: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How many different keys the anchor of each sorted entry has."""
    edges = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
    new = np.diff(keys, prepend=~keys[:1]) != 0
    return np.repeat(np.add.reduceat(new, edges, dtype=np.int64), np.diff(edges, append=len(keys))) if len(keys) else edges


def _two_variants(index: np.ndarray, anchors: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Of sorted entries, one each of two different keys per anchor."""
    index = index[np.diff(keys[index], prepend=~keys[index[:1]]) != 0]
    anchors = anchors[index]
    return index[np.arange(len(index)) - np.searchsorted(anchors, anchors) < 2]


PASSED_ON, SHARED, OPEN = 0, 1, 2


def block_rows(keys: np.ndarray, owners: np.ndarray, starts: np.ndarray, anywhere: bool, buckets: int,
               anchors: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Rows of one block of entries, whose equal ones lie side by side, in the order of their anchors if they have any."""
    shared, onward = _settle(starts, owners, anywhere)
    rows = [(SHARED, shared)]
    spread = keys >> HALF
    if anchors is not None:
        # An anchor with many different segments in this block needs no more than two of them to tell others.
        index = np.flatnonzero(onward)
        many = _variants(anchors[index], keys[index]) > 2
        rows.append((OPEN, index[many]))
        onward = np.append(index[~many], _two_variants(index[many], anchors, keys))
        spread, anchors = anchors & LOW, (anchors[onward] >> HALF).astype(np.uint32)
    own = int(keys[0] % np.uint64(buckets)) if len(keys) else 0  # settled entries can go anywhere
    for kind, chosen in rows:
        if len(keys[chosen]):
            yield _row(own, kind, keys[chosen], owners[chosen])
    bucket = (spread[onward] * np.uint64(buckets) >> HALF).astype(np.int64)
    order = np.lexsort((owners[onward], bucket))  # runs of one owner compress to almost nothing
    bucket, keys, owners = bucket[order], keys[onward][order], owners[onward][order]
    anchors = None if anchors is None else anchors[order]
    edges = np.flatnonzero(np.diff(bucket, prepend=-1))
    for a, b in zip(edges, [*edges[1:], len(bucket)]):
        yield _row(int(bucket[a]), PASSED_ON, keys[a:b], owners[a:b], None if anchors is None else anchors[a:b])


def _row(bucket: int, kind: int, keys: np.ndarray, owners: np.ndarray, anchors: np.ndarray | None = None) -> pa.RecordBatch:
    columns = [b"" if column is None else column.tobytes() for column in (keys, owners, anchors)]
    return pa.RecordBatch.from_arrays(
        [pa.array([bucket], pa.int32()), pa.array([kind], pa.int32()), *(pa.array([column], pa.binary()) for column in columns)],
        ["bucket", "kind", "keys", "owners", "anchors"])


def sorted_block(keys: np.ndarray, anchors: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal keys, and the keys of one anchor, together, and where each group of equal keys starts."""
    order = np.argsort(keys, kind="stable") if anchors is None else np.lexsort((keys, anchors))
    return order, np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))


def _entries(table: pa.Table, kind: int, columns=(("keys", np.uint64), ("owners", np.int64))) -> tuple[np.ndarray, ...]:
    """Keys and owners, or other columns, of all rows of one kind."""
    kinds = table.column("kind").to_numpy()
    return tuple(np.frombuffer(b"".join(v.as_py() for v, k in zip(table.column(name), kinds) if k == kind), dtype)
                 for name, dtype in columns)


def meet(rows: DataFrame, anywhere: bool, anchored: bool, buckets: int) -> DataFrame:
    """Bring equal keys together by bucket, and what is found together by document: one row per
    ``id`` with its ``shared`` and ``open`` keys.

    Both exchanges carry blocks, so their rows don't multiply with documents and buckets.
    """
    def settle(table: pa.Table) -> pa.Table:
        keys, owners = _entries(table, PASSED_ON)
        anchors = _entries(table, PASSED_ON, [("anchors", np.uint32)])[0] if anchored else None
        order, starts = sorted_block(keys, anchors)
        keys, owners = keys[order], owners[order]
        shared, _ = _settle(starts, owners, anywhere)
        parts = [(SHARED, *_entries(table, SHARED)), (SHARED, keys[shared], owners[shared]), (OPEN, *_entries(table, OPEN))]
        if anchored:
            # One of the equal segments stands for all of them.
            stands = ~shared
            stands[starts] = True
            opened = stands & (_variants(anchors[order], keys) > 1)
            parts.append((OPEN, keys[opened], owners[opened]))
        found = []
        for kind, keys, owners in parts:
            place = (mix(owners.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((owners, place))
            edges = np.flatnonzero(np.diff(place[order], prepend=-1))
            found += [_row(int(place[at[0]]), kind, keys[at], owners[at]) for at in np.split(order, edges[1:]) if len(at)]
        return pa.Table.from_batches(found, _row(0, 0, keys[:0], owners[:0]).schema)

    def gather(table: pa.Table) -> pa.Table:
        parts = [(kind, *_entries(table, kind)) for kind in (SHARED, OPEN)]
        kind = np.concatenate([np.full(len(keys), kind) for kind, keys, _ in parts])
        keys, owners = (np.concatenate([part[i] for part in parts]) for i in (1, 2))
        order = np.lexsort((kind, owners))
        kind, keys, owners = kind[order], keys[order], owners[order]
        edges = np.flatnonzero(np.diff(owners, prepend=owners[:1] - 1))
        spans = [(a, a + int(np.searchsorted(kind[a:b], OPEN)), b) for a, b in zip(edges, [*edges[1:], len(keys)])]
        return pa.Table.from_arrays(
            [pa.array(owners[edges]), pa.array([keys[a:m].tobytes() for a, m, _ in spans], pa.binary()),
             pa.array([keys[m:b].tobytes() for _, m, b in spans], pa.binary())], ["id", "shared", "open"])

    return (rows.groupBy("bucket").applyInArrow(settle, ROWS)
            .groupBy("bucket").applyInArrow(gather, "id long, shared binary, open binary"))


def drop_unused_shuffles(spark: SparkSession) -> None:
    """Free the disk of exchanges that no table needs any more.

    Spark deletes shuffle files once the driver's garbage collector finds their plan unused, which can
    take half an hour on a quiet driver. After a checkpoint the exchanges before it are such.
    """
    gc.collect()  # first Python's own references to plans
    for _ in range(2):  # what the first collection releases still holds some exchanges
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)


Values = Callable[[bytes], np.ndarray]


def shared_segments(texts: DataFrame, values: Values, window: int, gram: int, anywhere: bool, buckets: int) -> DataFrame:
    """First round over ``id`` and ``text``: keys of shared segments and of those to open, per id."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys, anchors, owners = (np.concatenate(column) for column in zip(*block))
            order, starts = sorted_block(keys, anchors)
            return block_rows(keys[order], owners[order], starts, anywhere, buckets, anchors[order])

        for batch in batches:
            for owner, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                for found, _, _ in segments(values(text.as_py().encode("utf-8", "replace")), window, gram):
                    block.append((found.key, found.anchor, np.full(len(found.key), owner)))
                    size += len(found.key)
                if size >= BLOCK:
                    yield from flush()
                    block, size = [], 0
        if block:
            yield from flush()

    return meet(texts.mapInArrow(scan, ROWS), anywhere, True, buckets)


def as_keys(data: bytes | None) -> np.ndarray:
    return np.unique(np.frombuffer(data or b"", dtype=np.uint64))


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which keys are among the sorted known ones."""
    if not len(known):
        return np.zeros(len(keys), dtype=bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def shared_windows(values: np.ndarray, window: int, gram: int, whole: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Marks each symbol that a shared window covers, given the keys of shared segments and windows."""
    change = np.zeros(len(values) + 1, dtype=np.int64)
    if len(whole) or len(single):
        for found, piece, offset in segments(values, window, gram):
            starts = np.repeat(among(found.key, whole), found.size)
            if len(single):
                starts |= among(piece.grams(window), single)
            at = np.flatnonzero(starts) + offset
            change[at] += 1
            change[at + window] -= 1
    return np.cumsum(change[:-1]) > 0


def opened_windows(values: np.ndarray, window: int, gram: int,
                   opened: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and hashes of the windows in opened segments."""
    for found, piece, offset in segments(values, window, gram):
        at = np.flatnonzero(np.repeat(among(found.key, opened), found.size))
        if len(at):
            yield at + offset, piece.hash(at, at + window)


def bucket_count(texts: DataFrame, bytes_per_hash: int) -> int:
    """Buckets for the texts' total size."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(texts.sparkSession.sparkContext.defaultParallelism, total // bytes_per_hash // BUCKET + 1)
