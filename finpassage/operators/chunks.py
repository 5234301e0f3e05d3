"""Chunking documents into token-budget passages, point rows and chunk resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finpassage.functions.text import content_id
from finpassage.functions.tokens import DEFAULT_TOKENIZER

# Token window of the passage embedder less the two reserved special tokens.
DEFAULT_WINDOW = 384
RESERVED_TOKENS = 2
DEFAULT_BUDGET = DEFAULT_WINDOW - RESERVED_TOKENS

CHUNK_VERSION = ("updated_at", "article_id", "field_idx", "chunk_idx")


def _cut_points(weights: Column, budget: int) -> Column:
    """0-based word indexes where chunks start, by a left fold whose count restarts at each cut.

    Only the cut points are accumulated; words are sliced afterwards, so no string or word
    list is copied per step.
    """
    init = F.struct(F.lit(0).cast("bigint").alias("s"), F.lit(0).alias("i"),
                    F.array().cast("array<int>").alias("starts"))

    def step(acc, w):
        w = w.cast("bigint")
        first = acc["i"] == 0
        cut = ~first & (acc["s"] + w > budget)
        return F.struct(
            F.when(first | cut, w).otherwise(acc["s"] + w).alias("s"),
            (acc["i"] + 1).alias("i"),
            F.when(first, F.array(F.lit(0))).when(cut, F.array_append(acc["starts"], acc["i"]))
             .otherwise(acc["starts"]).alias("starts"),
        )

    return F.aggregate(weights, init, step)["starts"]


def chunk_text_fields(docs: DataFrame, text_col: str = "text", budget: int = DEFAULT_BUDGET,
                      tokenizer=DEFAULT_TOKENIZER) -> DataFrame:
    """One row per chunk of every element of the array column ``text_col``.

    Each field is split at single spaces; a new chunk starts when the next word would push
    the running count above ``budget``. A word alone above the budget is its own chunk,
    flagged ``oversize``. Fields without tokens give no chunks. Adds ``field_idx``,
    ``chunk_idx``, ``chunk_text``, ``n_tokens`` and ``oversize``; other columns are carried.
    """
    carried = [c for c in docs.columns if c != text_col]
    # Outer explodes with filters on their output: a plain explode makes the optimizer add
    # a non-empty filter below the explode, which would evaluate the text expressions
    # feeding it (HTML decoding, token counts) a second time.
    fields = (docs.select(*carried, F.posexplode_outer(text_col).alias("field_idx", "_field"))
              .where(F.col("_field").isNotNull()))
    words = F.split(F.col("_field"), " ")
    if hasattr(tokenizer, "count_space_split"):
        # Most fields fit into one chunk, which is the field itself; only longer ones are cut into words.
        fields = fields.withColumn("_total", tokenizer.count("_field"))
        long = F.col("_total") > budget
        weights = F.when(long, tokenizer.count_space_split(F.col("_field")))
        with_weights = fields.withColumn("_words", F.when(long, words)).withColumn("_weights", weights)
    else:
        with_weights = fields.withColumn("_words", words).withColumn("_weights", tokenizer.count_words(F.col("_words")))
        with_weights = with_weights.withColumn("_total", F.aggregate("_weights", F.lit(0).cast("bigint"), lambda a, w: a + w))
    whole = F.col("_total") <= budget
    starts = F.when(whole, F.array(F.lit(0))).otherwise(_cut_points(F.col("_weights"), budget))
    exploded = (with_weights.withColumn("_starts", F.when(F.col("_total") > 0, starts))
                .select(*carried, "field_idx", "_field", "_total", "_words", "_weights", "_starts",
                        F.posexplode_outer("_starts").alias("chunk_idx", "_start"))
                .where(F.col("_start").isNotNull()))
    end = F.coalesce(F.try_element_at(F.col("_starts"), F.col("chunk_idx") + 2), F.size("_words"))
    length = end - F.col("_start")
    n_tokens = F.aggregate(F.slice("_weights", F.col("_start") + 1, length), F.lit(0), lambda a, w: a + w)
    text = F.array_join(F.slice("_words", F.col("_start") + 1, length), " ")
    return (exploded.select(*carried, F.col("field_idx").cast("int").alias("field_idx"),
                            F.col("chunk_idx").cast("int").alias("chunk_idx"),
                            F.when(whole, F.col("_field")).otherwise(text).alias("chunk_text"),
                            F.when(whole, F.col("_total")).otherwise(n_tokens).cast("int").alias("n_tokens"))
            .withColumn("oversize", F.col("n_tokens") > budget))


def chunk_documents(docs: DataFrame, budget: int = DEFAULT_BUDGET, tokenizer=DEFAULT_TOKENIZER) -> DataFrame:
    """Chunks of article documents with their lineage (doc, article, version, position)."""
    chunks = chunk_text_fields(docs.select("doc_id", "article_id", "updated_at", "text"), budget=budget,
                               tokenizer=tokenizer)
    return chunks.select("doc_id", "article_id", "updated_at", "field_idx", "chunk_idx",
                         F.col("chunk_text").alias("text"), "n_tokens", "oversize")


POINT_COLUMNS = ("chunk_id", "doc_id", "article_id", "updated_at", "field_idx", "chunk_idx", "text",
                 "headline", "summary", "url", "symbols", "author", "created_at")


def build_points(docs: DataFrame, budget: int = DEFAULT_BUDGET, tokenizer=DEFAULT_TOKENIZER) -> DataFrame:
    """One point row per chunk: its own text, its content id and the document's metadata."""
    chunks = chunk_text_fields(docs, budget=budget, tokenizer=tokenizer)
    return chunks.select(content_id("chunk_text").alias("chunk_id"), "doc_id", "article_id", "updated_at",
                         "field_idx", "chunk_idx", F.col("chunk_text").alias("text"), "headline", "summary",
                         "url", "symbols", "author", "created_at")


def resolve_latest(df: DataFrame, key: str, version_cols, count_col: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest version, compared column by column.

    An aggregate, so each task pre-combines its rows before the shuffle and a hot key
    costs one partial row per task, not a third of the table in one group.
    """
    others = [c for c in df.columns if c != key]
    version = F.struct(*[F.col(c) for c in version_cols])
    aggs = [F.max_by(F.struct(*[F.col(c) for c in others]), version).alias("_w")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col("_w")[c].alias(c) for c in others], *([count_col] if count_col else []))


def chunk_dedup(points: DataFrame) -> DataFrame:
    """One row per chunk_id, the greatest (updated_at, article_id, field_idx, chunk_idx) winning."""
    rows = points.select("chunk_id", "article_id", "updated_at", "field_idx", "chunk_idx", "text")
    return resolve_latest(rows, "chunk_id", CHUNK_VERSION, count_col="copies")


# Names of the article document fields, by position in the document's text array.
ARTICLE_FIELDS = ("headline", "summary", "body")


def chunk_token_profile(chunks: DataFrame, fields=ARTICLE_FIELDS, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """Token profile of passages per document field, to tune the passage budget.

    ``chunks`` holds one row per passage with ``field_idx``, ``n_tokens`` and ``oversize``.
    Per field: passages, mean tokens (rounded half to even), min, max, exact quartiles,
    oversize passages, passages filling more than nine tenths of the budget, and the mean
    share of the budget used. One partial aggregate per task and field is shuffled; the
    quartile state is a map of distinct token counts, bounded by the budget, not by rows.
    """
    names = F.element_at(F.array(*[F.lit(f) for f in fields]), F.col("field_idx") + 1)
    qs = F.percentile("n_tokens", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = chunks.groupBy("field_idx").agg(
        F.count(F.lit(1)).alias("passages"),
        F.bround(F.avg("n_tokens"), 0).cast("bigint").alias("mean"),
        F.min("n_tokens").cast("int").alias("min"), F.max("n_tokens").cast("int").alias("max"),
        qs.alias("_q"),
        F.count_if(F.col("oversize")).alias("oversize"),
        F.count_if(F.col("n_tokens") * 10 > budget * 9).alias("near_budget"),
        F.avg(F.col("n_tokens") / F.lit(budget)).alias("budget_share"))
    return stats.select(names.alias("field"), "passages", "mean", "min", "max",
                        F.col("_q")[0].cast("double").alias("p25"), F.col("_q")[1].cast("double").alias("p50"),
                        F.col("_q")[2].cast("double").alias("p75"), "oversize", "near_budget", "budget_share")


def indexed_passages(docs: DataFrame, budget: int = DEFAULT_BUDGET, tokenizer=DEFAULT_TOKENIZER) -> DataFrame:
    """The passages a backfill of ``docs`` would index: one per chunk text, the latest
    version winning, with its field, token count and oversize flag."""
    chunks = chunk_documents(docs, budget, tokenizer).withColumn("chunk_id", content_id("text"))
    rows = chunks.select("chunk_id", "article_id", "updated_at", "field_idx", "chunk_idx", "n_tokens", "oversize")
    return resolve_latest(rows, "chunk_id", CHUNK_VERSION)
