"""Pack documents into token-budget batches inside length buckets that waste the least padding.

Texts longer than the context window are cut into windows. A histogram of the piece lengths,
which has one row per length up to the window, goes to the driver; dynamic programming picks
the bucket boundaries with the smallest total padding. Every batch then holds pieces of one
bucket, padded to its boundary, up to the token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpassage.session import cut_lineage

#: About so many pieces are numbered together in one group.
GROUP_ROWS = 100_000


def choose_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges that minimise total padding.

    ``lengths`` are distinct and ascending. ``waste[j]`` is the least padding of the first j
    lengths in the buckets so far; a further bucket over lengths i..j pads all of them to the
    longest.
    """
    n = len(lengths)
    if not n:
        return []
    seen = np.append(0, np.cumsum(counts)).astype(float)
    tokens = np.append(0, np.cumsum(counts * lengths)).astype(float)
    waste = np.append(0.0, np.full(n, np.inf))
    cuts = []
    for _ in range(min(buckets, n)):
        grown, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        grown[0] = 0.0
        for j in range(1, n + 1):
            padded = waste[:j] + lengths[j - 1] * (seen[j] - seen[:j]) - (tokens[j] - tokens[:j])
            start[j] = padded.argmin()
            grown[j] = padded[start[j]]
        waste = grown
        cuts.append(start)
    bounds, j = [], n
    for start in reversed(cuts):
        if j == 0:
            break
        bounds.append(int(lengths[j - 1]))
        j = start[j]
    return bounds[::-1]


def pack(docs: DataFrame, tokens: Column, id_col: str = "doc_id", window: int = 4096, buckets: int = 16,
         budget: int = 65_536) -> DataFrame:
    """One row per piece of a document: where it lies in the text and which batch it trains in.

    ``tokens`` gives the token count of a row of ``docs``. The result has the id, ``piece``
    (from 0), ``first_token``, ``n_tokens``, ``padded_tokens`` (the bucket's bound) and
    ``batch``, the number of the batch within its bucket; ``padded_tokens`` and ``batch``
    together name a batch. Only the last batch of a bucket may be smaller than the budget
    allows. A document without tokens (null or empty) has one row with null ``padded_tokens``
    and ``batch``. Rows that repeat an id are packed like any other row.
    """
    if budget < window:
        raise ValueError("the token budget must hold one full window")
    sizes = cut_lineage(docs.select(F.col(id_col).alias("id"), F.coalesce(tokens, F.lit(0)).cast("long").alias("size")))
    last = F.greatest(F.lit(0), F.ceil(F.col("size") / window).cast("int") - 1)
    pieces = (sizes.select("id", "size", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
              .select("id", "piece", (F.col("piece").cast("long") * window).alias("first_token"),
                      F.least(F.lit(window), F.col("size") - F.col("piece") * window).cast("int").alias("n_tokens")))

    histogram = sorted((r.n_tokens, r.n) for r in
                       pieces.where("n_tokens > 0").groupBy("n_tokens").agg(F.count("*").alias("n")).collect())
    lengths, counts = (np.array(column, dtype=np.int64) for column in zip(*histogram or [(0, 0)]))
    bounds = choose_bounds(lengths, counts, buckets) if histogram else [0]
    groups = int(counts.sum() // GROUP_ROWS) + 1

    # Pieces are numbered through a whole bucket without bringing it together: each group of a
    # bucket numbers its own and starts after the pieces of the groups before it.
    bound = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("n_tokens")), 1)
    keyed = pieces.select("*", F.when(F.col("n_tokens") > 0, bound).alias("padded_tokens"),
                          F.pmod(F.xxhash64("id", "piece"), F.lit(groups)).alias("group"))
    before = Window.partitionBy("padded_tokens").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (keyed.where("n_tokens > 0").groupBy("padded_tokens", "group").agg(F.count("*").alias("n"))
              .select("padded_tokens", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("padded_tokens", "group").orderBy(F.xxhash64("piece", "id"), "id", "piece")
    numbered = keyed.where("n_tokens > 0").withColumn("place", F.row_number().over(within) - 1)
    batch = F.floor((F.col("start") + F.col("place")) / F.floor(F.lit(budget) / F.col("padded_tokens")))
    columns = [F.col("id").alias(id_col), "piece", "first_token", "n_tokens", "padded_tokens"]
    packed = numbered.join(starts, ["padded_tokens", "group"]).select(*columns, batch.alias("batch"))
    without = keyed.where("n_tokens = 0").select(*columns, F.lit(None).cast("long").alias("batch"))
    return packed.unionByName(without)
