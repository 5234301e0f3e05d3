"""Ranked lexical search without random access to documents.

The index holds, per shard of documents, the postings of the query terms. A search reads each
term's postings from the greatest impact on. What it has read gives every document a lower
bound of its score, and what the unread lists could still add gives an upper bound. Reading goes on
until no document outside of the best k can get in and the scores of those inside are final.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finpassage.llm.hashing import LOWER_BYTE_VALUES, words
from finpassage.session import cut_lineage

#: Terms are runs of letters and digits of ASCII and of all other characters.
BETWEEN_TERMS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: Texts are read together, and longer texts piece by piece, up to about so many bytes at once.
GROUP_BYTES = 1 << 22
#: Documents in one shard of the index, at most, and postings after which a shard is closed.
SHARD_DOCUMENTS = 1 << 15
SHARD_POSTINGS = 1 << 20
#: Queries are searched in blocks of so many bytes, which bounds what is broadcast.
QUERY_BYTES = 1 << 22
#: Postings of each list read in the first step; every step reads twice as many as the one before.
FIRST_STEP = 64
INDEX = ("ids binary, lengths binary, document binary, term binary, times binary, found array<int>, "
         "documents long, terms long")


@dataclass
class Queries:
    """A block of queries: their ids with Spark's type, and the number in ``vocabulary`` and the count of each one's terms."""
    ids: pa.Array
    kind: str
    terms: list[tuple[np.ndarray, np.ndarray]]
    vocabulary: np.ndarray


def term_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every term; only A-Z count as lower-case letters."""
    return words(data, LOWER_BYTE_VALUES, BETWEEN_TERMS)[:2]


def _pieces(data: bytes) -> Iterator[bytes]:
    """A text in pieces of about ``GROUP_BYTES`` that cut no term."""
    start = 0
    while len(data) - start > GROUP_BYTES:
        end = start + GROUP_BYTES
        while end < len(data) and not BETWEEN_TERMS[data[end]]:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def _query_block(queries: DataFrame) -> Queries:
    table = queries.toArrow()
    counts: dict[object, Counter] = {}
    for key, text in zip(table.column("id").to_pylist(), table.column("text").to_pylist()):
        counts.setdefault(key, Counter()).update(term_hashes((text or "").encode("utf-8", "replace"))[0].tolist())
    vocabulary = np.array(sorted(set().union(*counts.values())), dtype=np.uint64)
    terms = [(np.searchsorted(vocabulary, np.array(list(c), dtype=np.uint64)), np.array(list(c.values()), dtype=np.int64))
             for c in counts.values()]
    return Queries(pa.array(list(counts), table.schema.field("id").type), queries.schema["id"].dataType.simpleString(), terms,
                   vocabulary)


class _Shard:
    """Documents of one shard and their postings while it is built."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary, self.ids, self.lengths, self.postings, self.size = vocabulary, [], [], [], 0
        self.waiting: list[tuple[int, bytes]] = []
        self.waiting_bytes = 0

    def add(self, key: int, text: bytes) -> None:
        for piece in _pieces(text):
            self.waiting.append((len(self.ids), piece))
            self.waiting_bytes += len(piece)
            if self.waiting_bytes >= GROUP_BYTES:
                self.count()
        self.ids.append(key)

    def count(self) -> None:
        """Count the terms of the waiting texts."""
        owners = np.array([owner for owner, _ in self.waiting], dtype=np.int64)
        ends = np.cumsum([len(text) + 1 for _, text in self.waiting])
        hashes, starts = term_hashes(b" ".join([text for _, text in self.waiting]))
        owner = owners[np.searchsorted(ends, starts, side="right")]
        self.lengths.append(np.bincount(owner, minlength=len(self.ids) + 1))
        if len(self.vocabulary):
            term = np.searchsorted(self.vocabulary, hashes)
            known = self.vocabulary[np.minimum(term, len(self.vocabulary) - 1)] == hashes
            self.postings.append(np.unique(term[known] * SHARD_DOCUMENTS + owner[known], return_counts=True))
            self.size += len(self.postings[-1][0])
        self.waiting, self.waiting_bytes = [], 0

    def row(self) -> pa.RecordBatch:
        if self.waiting:
            self.count()
        n = len(self.ids)
        lengths = np.zeros(n, dtype=np.int64)
        for part in self.lengths:
            lengths[:len(part)] += part[:n]
        place, times = (np.concatenate(column) for column in zip(*self.postings)) if self.postings else (np.zeros(0, np.int64),) * 2
        place, inverse = np.unique(place, return_inverse=True)  # pieces of one text come together
        times = np.bincount(inverse, times, len(place)).astype(np.int64)
        term, document = np.divmod(place, SHARD_DOCUMENTS)
        found = np.bincount(term, minlength=len(self.vocabulary)).astype(np.int32)
        columns = (np.array(self.ids, dtype=np.int64), lengths, document.astype(np.int32), term.astype(np.int32), times)
        return pa.RecordBatch.from_arrays([*(pa.array([c.tobytes()], pa.binary()) for c in columns),
                                           pa.array([found], pa.list_(pa.int32())),
                                           pa.array([np.count_nonzero(lengths)], pa.int64()), pa.array([lengths.sum()], pa.int64())],
                                          [name.split()[0] for name in INDEX.split(", ")])


def search_lists(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, k: int,
                 least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents and their scores, from lists of (document, gain) by falling gain.

    A score is the sum of a document's gains. Equal scores go by id. Documents below ``least`` are left out.
    """
    low, seen = np.zeros(len(ids), dtype=np.int64), np.zeros((len(lists), len(ids)), dtype=bool)
    able, read, step = np.arange(len(ids)), 0, FIRST_STEP
    while True:
        for list_, (document, gain) in zip(seen, lists):
            now = document[read:read + step]
            low[now] += gain[read:read + step]
            list_[now] = True
        read, step = read + step, 2 * step
        next_gain = np.array([gain[read] if read < len(gain) else 0 for _, gain in lists], dtype=np.int64)
        if len(able) > k:
            least = max(least, int(np.partition(low[able], len(able) - k)[len(able) - k]))
        unread = np.flatnonzero(next_gain)
        high = low[able] + next_gain[unread] @ ~seen[np.ix_(unread, able)]
        able, final = able[high >= least], (high == low[able])[high >= least]
        if final.all():
            best = able[np.lexsort((ids[able], -low[able]))[:k]]
            return best, low[best]


def _shard_lists(row: dict, weights: np.ndarray, documents: int, terms: int) -> tuple[np.ndarray, list]:
    """Ids of a shard, and each term's documents and gains by falling gain."""
    kinds = {"ids": np.int64, "lengths": np.int64, "document": np.int32, "term": np.int32, "times": np.int64}
    ids, lengths, document, term, times = (np.frombuffer(row[name], kind) for name, kind in kinds.items())
    norm = 25 + 75 * lengths * documents // terms
    gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[document]))
    order = np.lexsort((-gain, term))
    edges = np.searchsorted(term[order], np.arange(len(weights) + 1))
    document, gain = document[order], gain[order]
    return ids, [(document[a:b], gain[a:b]) for a, b in zip(edges, edges[1:])]


def _best_of_shards(rows: Iterator[dict], queries: Queries, weights: np.ndarray, documents: int, terms: int,
                    k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query number, documents and scores of the best ``k`` in some shards; each shard has to beat those before it."""
    best = [(np.zeros(0, dtype=np.int64),) * 2] * len(queries.terms)
    for row in rows:
        ids, lists = _shard_lists(row, weights, documents, terms)
        for number, (wanted, counts) in enumerate(queries.terms):
            chosen = [(lists[term][0], lists[term][1] * count if count > 1 else lists[term][1])
                      for term, count in zip(wanted.tolist(), counts.tolist())]
            known, scores = best[number]
            found, gained = search_lists(chosen, ids, k, int(scores[-1]) if len(scores) == k else 1)
            known, scores = np.append(known, ids[found]), np.append(scores, gained)
            order = np.lexsort((known, -scores))[:k]
            best[number] = known[order], scores[order]
    for number, (known, scores) in enumerate(best):
        yield number, known, scores


def _search_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """The best documents of every part of the index for each query of a block."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(queries)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(shared.value.vocabulary)
        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                shard.add(key, text.as_py().encode("utf-8", "replace"))
                if len(shard.ids) == SHARD_DOCUMENTS or shard.size >= SHARD_POSTINGS:
                    yield shard.row()
                    shard = _Shard(shared.value.vocabulary)
        if shard.ids:
            yield shard.row()

    index = cut_lineage(docs.mapInArrow(build, INDEX))
    documents, terms = index.agg(F.sum("documents"), F.sum("terms")).first()
    weights = np.zeros(len(queries.vocabulary), dtype=np.int64)
    for term, found in index.select(F.posexplode("found")).groupBy("pos").agg(F.sum("col")).collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * found + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for number, known, scores in _best_of_shards(rows, shared.value, weights, documents, max(1, terms), k):
            yield pa.RecordBatch.from_arrays([shared.value.ids.take(pa.array([number] * len(known), pa.int64())),
                                              pa.array(known), pa.array(scores)], ["query", "doc", "score"])

    columns = [name.split()[0] for name in INDEX.split(", ")[:5]]
    return index.select(*columns).mapInArrow(search, f"query {queries.kind}, doc long, score long")


def rank(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
         query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each query text best: query id, ``rank`` from 1, document id and ``score``.

    Each occurrence of a term in a query adds the term's weight, which falls with the number of
    documents that hold it, times a gain that rises with its occurrences in the document and
    falls with the document's length. Scores are whole numbers; equal ones go by the smaller document id.
    Documents without any term of a query aren't returned. Null texts have no terms, rows
    without a document id take no part, and rows that share one are ranked each. Query rows
    that share an id are one query with the terms of all their different texts.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                          F.coalesce(text_col, F.lit("")).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).distinct()
    blocks = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = None
    for block in range(blocks):
        part = _search_block(texts, _query_block(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)), k)
        found = part if found is None else found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(
        F.col("query").alias(query_id_col), "rank", F.col("doc").alias(id_col), "score")
