"""Exact top-k inner-product search by term-at-a-time accumulation.

Each batch of candidates is turned into postings: per dimension, the candidates with a value
there and those values. A query walks its own non-zero dimensions and adds its weight times
the postings into a dense array with one score per candidate; a partition step then picks the
best. Tasks keep the best of all their batches, and the best of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpassage.session import scratch_path

Query = tuple[int, np.ndarray]


def scaled_integers(vector: str | Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, x as double; null if the vector can't be used.

    Vectors that are null, or that hold a null or a value that isn't finite, can't be used.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    doubles = vector.cast("array<double>")
    broken = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(vector.isNotNull() & ~broken, F.transform(doubles, lambda x: F.floor(x * scale)))


def _passes(queries: DataFrame, pass_bytes: int) -> Iterator[list[Query]]:
    """Queries in lists of at most ``pass_bytes`` of weights, streamed from the cluster."""
    block, size = [], 0
    for row in queries.toLocalIterator():
        block.append((row.id, np.array(row.weights, dtype=np.int64)))
        size += 8 * len(row.weights) + 64
        if size >= pass_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _postings(weights: pa.ListArray) -> list[tuple[np.ndarray | slice, np.ndarray]]:
    """Per dimension: the rows with a non-zero value there, and the values."""
    lengths = weights.value_lengths().to_numpy()
    values = weights.flatten().to_numpy()
    row = np.repeat(np.arange(len(lengths)), lengths)
    dimension = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.argsort(dimension, kind="stable")
    order = order[values[order] != 0]
    ends = np.searchsorted(dimension[order], np.arange(lengths.max(initial=0) + 1))
    lists = [(row[order[a:b]], values[order[a:b]]) for a, b in zip(ends, ends[1:])]
    return [(slice(None) if len(rows) == len(lengths) else rows, found) for rows, found in lists]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, best first; ties go to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = scores >= least
        ids, scores = ids[kept], scores[kept]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def top_k(vectors: DataFrame, queries: DataFrame, weights: Column, k: int = 5, id_col: str = "vec_id",
          pass_bytes: int = 32 << 20) -> DataFrame:
    """The k best rows of ``vectors`` for every row of ``queries``, both with ``id_col``.

    ``weights`` gives the integer vector of a row; rows where it or the id is null take no
    part. Missing trailing dimensions count as 0. A row isn't compared with rows of its own
    id. Returns ``query_id``, ``rank`` (from 1), the id as ``vec_id`` and the integer
    ``score``; a query that appears twice is answered once.

    Queries are broadcast in passes of ``pass_bytes``; each pass reads the vectors once and
    lands its answers in the shared folder.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), weights.alias("weights")).dropna()
    asked = queries.select(F.col(id_col).cast("long").alias("id"), weights.alias("weights")).dropna()
    folder = scratch_path(spark, "top-k")
    schema = "query_id long, row int, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/pass=-1")

    for number, block in enumerate(_passes(asked, pass_bytes)):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            nothing = np.empty(0, dtype=np.int64)
            best = [(nothing, nothing)] * len(shared.value)
            for batch in batches:
                ids, postings = batch.column("id").to_numpy(), _postings(batch.column("weights"))
                for i, (query_id, query) in enumerate(shared.value):
                    scores = np.zeros(len(ids), dtype=np.int64)
                    for weight, (rows, values) in zip(query.tolist(), postings):
                        if weight:
                            scores[rows] += weight * values
                    others = ids != query_id
                    found_ids, found = _best(ids[others], scores[others], k)
                    best[i] = _best(np.append(best[i][0], found_ids), np.append(best[i][1], found), k)
            sizes = [len(ids) for ids, _ in best]
            if sum(sizes):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _ in shared.value], sizes).astype(np.int64)),
                     pa.array(np.repeat(np.arange(len(best)), sizes).astype(np.int32)),
                     pa.array(np.concatenate([ids for ids, _ in best])),
                     pa.array(np.concatenate([scores for _, scores in best]))],
                    ["query_id", "row", "vec_id", "score"])

        usable.mapInArrow(search, schema).write.parquet(f"{folder}/pass={number}")
        shared.destroy()

    first = Window.partitionBy("query_id", "pass", "row").orderBy(F.desc("score"), "vec_id")
    once = Window.partitionBy("query_id").orderBy("pass", "row")
    found = spark.read.schema(f"{schema}, pass int").parquet(folder)
    return (found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
            .withColumn("answer", F.dense_rank().over(once)).where("answer = 1")
            .select("query_id", "rank", "vec_id", "score"))
