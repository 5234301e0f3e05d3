"""Text quality scores from an additive model over surface features of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpassage.llm import additive
from finpassage.llm.labelled import training_sample

FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "stops", "shouts", "line_words",
            "repeated_lines", "distinct_words", "longest_word", "spaces")
LOWER, UPPER, DIGIT, SPACE, STOP, SHOUT, SYMBOL = range(7)
#: Class of each byte of UTF-8; bytes of multi-byte characters count as lower-case letters.
BYTE_CLASS = np.full(256, SYMBOL, dtype=np.uint8)
for _bytes, _kind in ((b"abcdefghijklmnopqrstuvwxyz", LOWER), (bytes(range(128, 256)), LOWER),
                      (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER), (b"0123456789", DIGIT), (b" \t\r\n\v\f", SPACE),
                      (b".,;:'\"()-", STOP), (b"!?", SHOUT)):
    BYTE_CLASS[np.frombuffer(_bytes, dtype=np.uint8)] = _kind


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one text; a null text counts as empty."""
    text = text or ""
    counts = np.bincount(BYTE_CLASS[np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)], minlength=7)
    size = max(1, int(counts.sum()))
    words, lines = text.split(), [line for line in text.split("\n") if line]
    n = max(1, len(words))
    return [float(np.log1p(len(words))), (size - counts[SPACE]) / n,
            counts[UPPER] / max(1, counts[UPPER] + counts[LOWER]), counts[DIGIT] / size, counts[SYMBOL] / size,
            counts[STOP] / n, counts[SHOUT] / n, len(words) / max(1, len(lines)),
            1 - len(set(lines)) / max(1, len(lines)), len(set(words)) / n ** 0.8,
            float(max(map(len, words), default=0)), counts[SPACE] / size]


def features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and the ``features`` array of every document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(rows, pa.list_(pa.float64()))],
                                             ["id", "features"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(measure, f"id {rows.schema['id'].dataType.simpleString()}, features array<double>")


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", folds: int = 3, held_out: int = 1,
          max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> additive.AdditiveModel:
    """Fit the model on up to ``max_rows`` labelled documents outside the held-out fold.

    The driver receives that many rows of ``len(FEATURES)`` numbers and no texts.
    """
    sample = F.broadcast(training_sample(labels, label_col, folds, held_out, max_rows, id_col))
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(sample, "id")
    # The label travels as the id of the row, since nothing else of the row is needed.
    table = features(chosen.select(F.col("label").alias("id"), "text"), "id", "text").toArrow()
    x = np.array(table.column("features").to_pylist(), dtype=float).reshape(-1, len(FEATURES))
    return additive.fit(x, table.column("id").to_numpy().astype(float))


def score(docs: DataFrame, model: additive.AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` in 0..1 and ``predicted`` (1 from 0.5 on).

    Null and empty texts are scored like any other, by the features of an empty text.
    Repeated ids give repeated rows; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(text.as_py()) for text in batch.column("text")]
            found = shared.value.predict(np.array(rows, dtype=float).reshape(-1, len(FEATURES)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.float64()),
                                              pa.array((found >= 0.5).astype(np.int32))],
                                             [id_col, "score", "predicted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{id_col}` {kind}, score double, predicted int")
