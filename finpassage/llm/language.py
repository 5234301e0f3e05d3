"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text on the cluster. The log-probabilities form
one matrix of ``BUCKETS`` rows and a column per language, which is broadcast; a document's
score is the sum of the rows its n-grams select.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

ORDERS = 3
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
#: The broadcast matrix takes BUCKETS * MAX_LANGUAGES * 4 bytes at most (32 MB).
MAX_LANGUAGES = 256
#: Texts are read in pieces of so many characters; a cut counts as the end of a word.
PIECE = 1 << 18
SPACE = 32
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    #: One row per n-gram bucket, one column per language.
    log_prob: np.ndarray


@functools.lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """Code point -> lower-case letter, or a space for everything that is no letter."""
    table = np.full(sys.maxunicode + 1, SPACE, dtype=np.uint32)
    for code in range(len(table)):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of 1 to ``ORDERS`` characters, piece by piece; nothing if no letter is in the text."""
    table = _folded()
    for start in range(0, len(text), PIECE):
        codes = np.frombuffer(text[start:start + PIECE].encode("utf-32-le", "surrogatepass"), dtype="<u4")
        letters = table[codes]
        kept = letters != SPACE
        if not kept.any():
            continue
        kept[1:] |= kept[:-1].copy()  # a run of other characters is one space
        letters = np.concatenate(([SPACE], letters[kept], [SPACE])).astype(np.uint32)
        rolled = letters
        for order in range(1, ORDERS + 1):
            if order > 1:
                rolled = rolled[:-1] * np.uint32(0x01000193) + letters[order - 1:]
            yield ((rolled * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.intp)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    waiting: dict[str, list[np.ndarray]] = {}

    def add_up(lang: str) -> None:
        counts[lang] += np.bincount(np.concatenate(waiting.pop(lang)), minlength=BUCKETS)

    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
            if lang not in counts:
                counts[lang], texts[lang] = np.zeros(BUCKETS, dtype=np.int64), 0
            grams = list(gram_buckets(text.as_py()))
            texts[lang] += bool(grams)
            if grams:
                waiting.setdefault(lang, []).extend(grams)
                if len(waiting[lang]) > 1000 or len(grams[0]) > PIECE // 4:
                    add_up(lang)
    for lang in list(waiting):
        add_up(lang)
    for lang, found in counts.items():
        buckets = np.flatnonzero(found)
        # Bucket -1 carries the number of texts, for the prior.
        yield pa.RecordBatch.from_pydict({
            "lang": pa.array([lang] * (len(buckets) + 1), pa.string()),
            "bucket": pa.array(np.append(buckets, -1), pa.int32()),
            "n": pa.array(np.append(found[buckets], texts[lang]), pa.int64())})


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on every row whose text and language are not null.

    Counts are summed by the cluster; the driver gets one number per bucket and language.
    Without labelled rows the model knows no language.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    summed = (rows.mapInArrow(_count_grams, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    table = summed.limit(MAX_LANGUAGES * (BUCKETS + 1) + 1).toArrow()
    languages = sorted(set(table.column("lang").unique().to_pylist()))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages: the model is broadcast and would be too large")
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS, 0), dtype=np.float32))
    column = np.searchsorted(np.array(languages), np.array(table.column("lang").to_pylist()))
    bucket, n = table.column("bucket").to_numpy(), table.column("n").to_numpy()
    texts, counts = np.zeros(len(languages)), np.zeros((BUCKETS, len(languages)))
    texts[column[bucket < 0]] = n[bucket < 0]
    counts[bucket[bucket >= 0], column[bucket >= 0]] = n[bucket >= 0]
    counts += smoothing
    return LanguageModel(languages, np.log((texts + 1) / (texts + 1).sum()),
                         np.log(counts / counts.sum(axis=0)).astype(np.float32))


def score_text(text: str | None, model: LanguageModel) -> tuple[str | None, float]:
    """Most probable language and its posterior probability; ``und`` and 0 without a letter.

    The language is None if the text has letters but the model knows no language.
    """
    total, found = model.log_prior.astype(np.float64), False
    for grams in gram_buckets(text or ""):
        found = True
        # A row of ones times the selected rows sums them.
        total = total + np.ones(len(grams), dtype=np.float32) @ model.log_prob.take(grams, axis=0)
    if not found or not model.languages:
        return None if found else UNKNOWN, 0.0
    best = int(np.argmax(total))
    return model.languages[best], float(1 / np.exp(total - total[best]).sum())


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
             carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its id, ``lang_pred`` and ``score`` in 0..1.

    Null texts, and texts without a letter, are ``und`` with score 0. Other texts have a null
    language if the model learned none. Equal scores go to the language that sorts first. Repeated ids give repeated rows. Columns named in ``carry`` come
    along in a struct ``carried``; others are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [score_text(text.as_py(), shared.value) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64()), *batch.columns[2:]],
                ["id", "lang_pred", "score", *batch.schema.names[2:]])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       *([F.struct(*(F.col(f"`{c}`") for c in carry)).alias("carried")] if carry else []))
    result = StructType([rows.schema["id"], StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         *rows.schema.fields[2:]])
    return rows.mapInArrow(predict, result).withColumnRenamed("id", id_col)
