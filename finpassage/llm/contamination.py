"""Find benchmark passages in documents by spaced-seed hashing, in built-in functions only.

A seed is a stretch of ``SPAN`` words of which a fixed mask ignores some, so that two texts
still share seeds where words were substituted. Seeds of the benchmark join those of the
documents; around every hit the two texts are then laid side by side and compared word by word.
Items shorter than a seed are found by hashes of the whole item, less the words that may differ.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpassage.session import cut_lineage

SPAN = 8
#: Positions each mask keeps: of four neighbouring pairs, any two are ignored. Whatever two
#: words of a stretch are substituted, some mask ignores both.
MASKS = [[p for pair in pairs for p in (2 * pair, 2 * pair + 1)] for pairs in combinations(range(SPAN // 2), 2)]
#: Documents are seeded at every so manieth word, the benchmark at every word.
STRIDE = 4
#: Items of so many words share a seed wherever they stand, even if the document's end cuts off
#: two words. For shorter ones, documents are seeded at every word.
LONG = SPAN + STRIDE - 1 + 2
#: Tables of up to so many seeds or hits are broadcast (about 40 bytes each); larger ones are shuffled.
BROADCAST_ROWS = 500_000


def word_hashes(text: str) -> Column:
    """Hashes of a text's words: runs of letters and digits, in lower case. Null has none."""
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(words, lambda w: F.xxhash64(w))


def _seed(words: str, place: Column, number: int, mask: Iterable[int]) -> Column:
    """Hash of the words that a mask keeps from ``place`` on. Places count from 0; get() does too."""
    return F.xxhash64(F.lit(number), *(F.get(F.col(words), place + i) for i in mask)).alias("seed")


def _seeds(words: str, stride: int, beyond: int = 0) -> Column:
    """Array of (seed, place) for every mask at every ``stride``-th word.

    Stretches may reach ``beyond`` either end of the text by so many words.
    """
    last = F.size(words) - SPAN + beyond
    places = F.when(last >= -beyond, F.sequence(F.lit(-beyond), last, F.lit(stride))).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(places, lambda p: F.array(*(
        F.struct(_seed(words, p, number, mask), p.alias("place")) for number, mask in enumerate(MASKS)))))


def _small(rows: DataFrame) -> DataFrame:
    """The rows, marked for broadcast if there are few enough of them."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _hits(texts: DataFrame, tests: DataFrame, stride: int, beyond: int = 0) -> DataFrame:
    """Alignments in which a document and an item share a seed."""
    test_seeds = (tests.select("item", F.explode(_seeds("item_words", 1)).alias("s"))
                  .select("item", "s.seed", F.col("s.place").alias("item_place")).distinct())
    doc_seeds = (texts.select("id", word_hashes("text").alias("words"))
                 .select("id", F.explode(_seeds("words", stride, beyond)).alias("s")).select("id", "s.seed", "s.place"))
    # Hits of one alignment are merged before anything is shuffled.
    return (doc_seeds.join(_small(test_seeds), "seed")
            .select("id", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct())


def _short_matches(texts: DataFrame, tests: DataFrame, sizes: list[int], share: float) -> DataFrame:
    """Best alignment of each document with each item of one of the ``sizes``, all below ``SPAN``."""
    masks = [(size, mask) for size in sizes for kept in range(math.ceil(size * share), size + 1)
             for mask in combinations(range(size), kept)]
    test_seeds = (tests.select("item", F.size("item_words").alias("n"), F.explode(F.array(*(
        F.struct(F.lit(size).alias("size"), F.lit(len(mask)).alias("equal_words"), _seed("item_words", F.lit(0), number, mask))
        for number, (size, mask) in enumerate(masks)))).alias("s"))
        .where("n = s.size").select("item", "s.seed", "s.equal_words").distinct())
    # An item's first words may be missing, as may its last.
    places = F.sequence(F.lit(-max(mask[0] for _, mask in masks)), F.size("words"))
    doc_seeds = (texts.select("id", word_hashes("text").alias("words"))
                 .select("id", F.explode(F.flatten(F.transform(places, lambda p: F.array(*(
                     F.struct(_seed("words", p, number, mask), p.alias("shift"))
                     for number, (_, mask) in enumerate(masks)))))).alias("s")).select("id", "s.seed", "s.shift"))
    return (doc_seeds.join(_small(test_seeds), "seed").groupBy("id", "item")
            .agg(F.max(F.struct("equal_words", (-F.col("shift")).alias("back"))).alias("best")))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                 share: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds a passage of.

    A passage counts if, in some stretch of ``window`` words of the item (the whole item if it
    is shorter), at least ``share`` of the words stand at the same places in the document.
    Returns the id, the item's id, ``first_word`` (where the item begins in the document, in
    words; negative if its beginning is missing) and ``equal_words`` of the best such
    alignment. At the default ``window`` and ``share`` every such pair is found. Texts that are
    null or have no words match nothing. Ids that repeat are treated as one document or item
    with several texts.
    """
    tests = cut_lineage(benchmark.select(F.col(item_col).alias("item"), word_hashes(item_text_col).alias("item_words"))
                        .where(F.col("item").isNotNull() & (F.size("item_words") > 0)))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()

    size = F.size("item_words")
    short = sorted(n for n, in tests.select(size.alias("n")).where(F.col("n") < LONG).distinct().collect())

    hits = _hits(texts, tests.where(size >= LONG), STRIDE)
    if short and short[-1] >= SPAN:
        # One of 8 words may be cut off by either end of the document.
        hits = hits.union(_hits(texts, tests.where((size >= SPAN) & (size < LONG)), 1, 1))
    hits = cut_lineage(hits)

    # Only documents with a hit are read again; each row compares one alignment.
    ids = _small(hits.select("id").distinct())
    suspects = texts.join(ids, "id").select("id", word_hashes("text").alias("words"))
    aligned = suspects.join(_small(hits), "id").join(tests, "item")
    equal = F.transform("item_words", lambda w, i: F.coalesce(
        F.when(i + F.col("shift") >= 0, F.get(F.col("words"), i + F.col("shift"))) == w, F.lit(False)).cast("int"))
    span = F.least(F.lit(window), F.size("equal"))
    sums = F.transform(F.sequence(F.lit(1), F.size("equal") - span + 1), lambda i: F.aggregate(
        F.slice(F.col("equal"), i, span), F.lit(0), lambda total, x: total + x))
    # The array passes through explode() so that it is computed once, not at every use.
    found = (aligned.select("id", "item", "shift", F.explode(F.array(equal)).alias("equal"))
             .withColumn("best", F.array_max(sums)).where(F.col("best") >= F.ceil(span * share))
             .withColumn("equal_words", F.aggregate("equal", F.lit(0), lambda total, x: total + x)))
    best = found.select("id", "item", F.struct("equal_words", (-F.col("shift")).alias("back")).alias("best"))
    if short and short[0] < SPAN:
        best = best.union(_short_matches(texts, tests, [n for n in short if n < SPAN], share))
    return (best.groupBy("id", "item").agg(F.max("best").alias("best"))
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col),
                    (-F.col("best.back")).alias("first_word"), F.col("best.equal_words").alias("equal_words")))
