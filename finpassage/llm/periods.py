"""Find periodic stretches of text: the same words over and over.

The dictionary of basic factors names every stretch of 1, 2, 4, 8, ... words by its hash. Where
a stretch occurs again after no more than its own length, the distance proposes a period. The
proposals of one repetition are neighbours with equal distance, so joining them extends each to
both sides as far as it goes, and leaves one entry for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpassage.llm.hashing import Stretches, mix, words

#: Short texts are searched together, up to so many bytes at once.
GROUP_BYTES = 1 << 21
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def find_runs(values: np.ndarray, least_length: int = 6, least_periods: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every maximal repetition in a sequence of 64-bit values.

    A repetition counts if it has ``least_length`` values and ``least_periods`` periods, of
    which there must be 3 at least. Sorted by start, then period.
    """
    if least_periods < 3:
        raise ValueError("repetitions of less than 3 periods can't be told from two equal stretches")
    stretches, at, size, found = Stretches(values), np.arange(len(values)), 1, []
    while len(at):
        at = at[at + size <= len(values)]
        names = stretches.hash(at, at + size)
        order = np.argsort(names, kind="stable")
        again = names[order[1:]] == names[order[:-1]]
        start, period = at[order[:-1][again]], at[order[1:][again]] - at[order[:-1][again]]
        # Smaller periods came up with shorter stretches, larger ones will with longer.
        own = (period <= size) & (2 * period > size)
        start, period = start[own], period[own]
        chain = np.lexsort((start, period))
        start, period = start[chain], period[chain]
        first = np.flatnonzero(np.append(True, (np.diff(start) != 1) | (np.diff(period) != 0))[:len(start)])
        last = np.append(first[1:], len(start))[:len(first)] - 1
        found.append((start[first], start[last] - start[first] + period[first] + size, period[first]))
        # A longer stretch can only occur twice where this one does.
        twice = np.zeros(len(at), dtype=bool)
        twice[order[1:][again]] = twice[order[:-1][again]] = True
        at, size = at[twice], 2 * size
    start, length, period = (np.concatenate(column) for column in zip(*found)) if found else (np.empty(0, np.int64),) * 3
    kept = np.flatnonzero(length >= np.maximum(least_length, least_periods * period))
    kept = kept[np.lexsort((period[kept], start[kept]))]
    return start[kept], length[kept], period[kept]


def _search(texts: list[bytes], least_length: int, least_periods: int) -> Iterator[tuple[list[tuple], bytes]]:
    """Runs of each text, and the text without repeated periods."""
    ends = np.cumsum([len(text) + 1 for text in texts])
    values, starts, _ = words(b" ".join(texts))
    edges = np.searchsorted(starts, ends)
    # Words of different texts never equal each other.
    values = mix(values + mix(np.searchsorted(ends, starts, side="right").astype(np.uint64) + np.uint64(1)))
    start, length, period = find_runs(values, least_length, least_periods)
    change = np.zeros(len(values) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    kept = np.cumsum(change[:-1]) == 0
    runs, a = np.searchsorted(start, edges), 0
    for i, text in enumerate(texts):
        found, b = slice(runs[i - 1] if i else 0, runs[i]), int(edges[i])
        rows = list(zip((start[found] - a).tolist(), length[found].tolist(), period[found].tolist()))
        left = text.split()
        yield rows, b" ".join([word for word, stays in zip(left, kept[a:b].tolist()) if stays] if rows else left)
        a = b


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_length: int = 6,
                  least_periods: int = 4) -> DataFrame:
    """Every document's periodic runs of words, and its text with one period left of each.

    A run is a stretch of words in which words one period apart are equal, that no
    neighbouring word extends. It has at least ``least_length`` words and ``least_periods``
    times its smallest period. Words are parted by ASCII white space and compared unchanged.
    Returns one row per input row: the id, ``runs`` (start, length and period in words, by
    start, then period) and ``collapsed`` (the words outside of runs and the first period of
    each, joined by one space; a word stays out if any run repeats it). Null and empty texts
    have no runs and an empty ``collapsed``. Ids may be null or repeated; other columns are not read.
    A text is searched as a whole, which takes about 100 bytes of memory a word.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py().encode("utf-8", "replace") for text in batch.column("text")]
            group = np.cumsum([len(text) for text in texts]) // GROUP_BYTES
            edges = [*np.flatnonzero(np.diff(group, prepend=-1)).tolist(), len(texts)]
            for a, b in zip(edges, edges[1:]):
                found = list(_search(texts[a:b], least_length, least_periods))
                runs = [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(a, b - a),
                     pa.array(runs, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                     pa.array([text.decode() for _, text in found], pa.string())], ["id", "runs", "collapsed"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(search, f"id {kind}, runs {RUNS}, collapsed string").withColumnRenamed("id", id_col)


def run_digests(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document of ``periodic_runs``: the number of runs, the longest one, and SHA-256 digests.

    The longest run is the first of the longest ones, with the smaller period if two start
    together. ``runs_sha256`` covers a line ``start,length,period`` per run.
    """
    # Structs compare field by field, so the greatest has the smallest start and period among the longest.
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *(run[name].cast("string") for name in
                                                                        ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
