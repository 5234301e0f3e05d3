"""Remove word passages that occur more than once.

Documents meet at winnowed anchors, where equal segments are settled as a whole. Where segments
of one anchor differ, every window of ``length`` words in them is hashed, and equal hashes are
joined. This finds the same words as extending each match to both sides, but compares no
documents in pairs, whose number grows with the square of a passage's copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpassage.llm import repeats
from finpassage.llm.hashing import words
from finpassage.session import cut_lineage

GRAM = 12
#: Bytes of text per anchor, roughly, to size the buckets.
BYTES_PER_ANCHOR = 60


def _word_values(data: bytes) -> np.ndarray:
    return words(data)[0]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35) -> DataFrame:
    """Every document without the words that lie in a repeated passage of ``length`` words.

    A passage is repeated if the same words, unchanged, start anywhere else, also in the same
    document; all its copies go. Words are parted by ASCII white space. Returns one row per
    input row: the id, ``n_words``, ``n_removed``, ``kept_text`` (kept words joined by one
    space) and ``kept_sha256`` (of its UTF-8 bytes). A null text has no words. Rows with a
    null id are returned whole and aren't compared with others.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    named = texts.where(F.col("id").isNotNull() & (F.length("text") >= 2 * length - 1))
    buckets = repeats.bucket_count(named, BYTES_PER_ANCHOR)
    first = cut_lineage(repeats.shared_segments(named, _word_values, length, GRAM, True, buckets))

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            keys, owners = (np.concatenate(column) for column in zip(*block))
            order, starts = repeats.sorted_block(keys)
            return repeats.block_rows(keys[order], owners[order], starts, True, buckets)

        for batch in batches:
            for owner, text, opened in zip(batch.column("id").to_pylist(), batch.column("text"), batch.column("open")):
                for _, keys in repeats.opened_windows(_word_values(text.as_py().encode("utf-8", "replace")), length, GRAM,
                                                      repeats.as_keys(opened.as_py())):
                    block.append((keys, np.full(len(keys), owner)))
                    size += len(keys)
                if size >= repeats.BLOCK:
                    yield from flush()
                    block, size = [], 0
        if block:
            yield from flush()

    parted = first.where(F.length("open") > 0).select("id", "open")
    windows = repeats.meet(named.join(parted, "id").mapInArrow(hash_windows, repeats.ROWS), True, False, buckets)
    single = windows.select("id", F.col("shared").alias("single"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, shared, one in zip(*(batch.column(name) for name in ("text", "shared", "single"))):
                data = text.as_py().encode("utf-8", "replace")
                values, starts, ends = words(data)
                gone = repeats.shared_windows(values, length, GRAM, repeats.as_keys(shared.as_py()),
                                              repeats.as_keys(one.as_py()))
                kept = b" ".join([data[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist())])
                rows.append((len(values), int(gone.sum()), kept.decode(), hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())],
                ["id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    found = first.select("id", "shared").join(single, "id", "left")
    return (texts.join(found, "id", "left")
            .mapInArrow(cut, "id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
            .withColumnRenamed("id", id_col))
