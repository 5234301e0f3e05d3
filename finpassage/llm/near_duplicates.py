"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A signature has ``CHUNKS * CHUNK`` places of 16 bits. Two signatures that differ in at most
``2 * CHUNKS - 1`` places agree in all but one place of some chunk, by the pigeonhole principle.
So each chunk is indexed once for every place that may be wrong, and all pairs within that
distance share an index key. At a similarity of 0.8, 2 pairs in 100,000 share none.

Copies of a text count once. The texts of one key are gathered around the smallest of them, and
links are confirmed on the full sets of shingles inside such a group. A group reports a
spanning set of links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpassage.llm.components import components
from finpassage.llm.hashing import BASE, LOWER_BYTE_VALUES, Stretches, mix, words
from finpassage.session import cut_lineage

CHUNKS, CHUNK = 8, 5
PLACES = mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
#: A group with more shingles than this is compared in parts.
PART_SHINGLES = 4_000_000


def shingles(text: str | None, size: int) -> np.ndarray:
    """Distinct hashes of a text's runs of ``size`` words, or of all its words if they are fewer."""
    found = words((text or "").encode("utf-8", "replace"), LOWER_BYTE_VALUES)[0]
    return np.unique(Stretches(found).grams(min(size, len(found)))) if len(found) else found


def signature(found: np.ndarray) -> np.ndarray:
    """The lowest 16 bits of the smallest hash under each of the signature's hash functions."""
    least = np.full(len(PLACES), ~np.uint64(0))
    for start in range(0, len(found), 256):
        part = found[start:start + 256, None]
        least = np.minimum(least, (part * PLACES ^ (part >> np.uint64(32)) * PLACES[::-1]).min(axis=0))
    return mix(least) & np.uint64(0xFFFF)


def index_keys(places: np.ndarray) -> np.ndarray:
    """For every chunk and every place of it that may be wrong: a key of the other places."""
    keys = []
    for number, chunk in enumerate(places.reshape(CHUNKS, CHUNK)):
        for wrong in range(CHUNK):
            key = np.uint64(0)
            for value in np.delete(chunk, wrong):
                key = key << np.uint64(16) | value
            keys.append(key ^ PLACES[number * CHUNK + wrong])
    return mix(np.array(keys, dtype=np.uint64))


def _link(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity reaches ``percent``, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(len(values), dtype=np.int32)
    group, links = np.arange(len(sets)), []
    for one in range(len(sets) - 1):
        others, rest = slice(one + 1, None), starts[one + 1]
        least, most = np.minimum(sizes[others], sizes[one]), np.maximum(sizes[others], sizes[one])
        wanted = (group[others] != group[one]) & (100 * least >= percent * most)
        if not wanted.any():
            continue
        own = places[starts[one]:rest]
        present[own] = 1
        common = np.add.reduceat(present[places[rest:]], starts[others] - rest)
        present[own] = 0
        near = np.flatnonzero(wanted & (100 * common >= percent * (sizes[one] + sizes[others] - common))) + one + 1
        joined, first = np.unique(group[near], return_index=True)
        links += [(one, int(near[i])) for i in first]
        group[np.isin(group, joined)] = group[one]
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``size``-word shingles have a Jaccard similarity of
    ``percent`` or more; A-Z count as a-z. ``component_id`` is the smallest id reachable over
    links, and ``kept`` marks the document of that id. Texts without words are linked with
    nothing. A row with a null id is kept and has a null component. Rows that share an id are
    each judged by their own text.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, keys = [], []
            for text in batch.column("text"):
                found = shingles(text.as_py(), size)
                whole = Stretches(found).grams(len(found)).view(np.int64)[0] if len(found) else None
                sets.append((len(found), whole))
                keys.append(index_keys(signature(found)).view(np.int64) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([n for n, _ in sets], pa.int64()), pa.array([s for _, s in sets], pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "content", "keys"])

    signed = cut_lineage(texts.mapInArrow(sign, "id long, n_shingles long, content long, keys array<long>"))
    named = signed.where(F.col("id").isNotNull() & F.col("content").isNotNull())
    classes = named.groupBy("content").agg(F.min("id").alias("first"))

    # Only the first copy of a text is indexed; its id stands for the text.
    indexed = (named.join(classes, "content").where("id = first").dropDuplicates(["content"])
               .select("id", "n_shingles", F.explode("keys").alias("key")))
    shared = indexed.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last")
    members = cut_lineage(indexed.join(shared.select("key", "pivot"), "key").select("pivot", "id", "n_shingles").distinct())

    # A large group is cut into parts, and every two parts meet.
    parts = members.groupBy("pivot").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least(part, other).alias("low"), F.greatest(part, other).alias("high")))
    placed = members.join(parts, "pivot").select("pivot", "id", F.explode(meetings).alias("parts"))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text.as_py(), size).tobytes() for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "shingles"])

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids = table.column("id").to_numpy()
        links = _link([np.frombuffer(s.as_py(), dtype=np.uint64) for s in table.column("shingles")], percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(ids[list(a)], pa.int64()), "b": pa.array(ids[list(b)], pa.int64())})

    wanted = members.select("id").distinct()
    sets = texts.join(wanted, "id").mapInArrow(read_sets, "id long, shingles binary")
    links = (placed.join(sets, "id").groupBy("pivot", "parts").applyInArrow(confirm, "a long, b long"))
    reached = components(links)

    own = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return (signed.select("id", "n_shingles", "content").join(classes, "content", "left")
            .join(reached, F.col("first") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), "n_shingles", own.alias("component_id"),
                    F.coalesce(F.col("id") == own, F.lit(True)).alias("kept")))
