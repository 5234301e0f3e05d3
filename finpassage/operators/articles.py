"""News articles: frame parsing and validation, documents, labels, filters and time slices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finpassage.functions.text import clean_news_text, content_id, html_to_text
from finpassage.schemas import FRAME_ELEMENT_RAW, REQUIRED_ARTICLE_FIELDS
from finpassage.session import cut_lineage, spread

# Reject reasons, in the order they are checked.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"

ARTICLE_COLUMNS = ("id", "headline", "summary", "author", "created_at", "updated_at", "url", "content",
                   "symbols", "source")


class RejectedArticleError(ValueError):
    """Raised by strict parsing when a frame element fails validation."""


def parse_frame_elements(frames: DataFrame, *carried: str) -> DataFrame:
    """Every element of every frame, typed, with its frame kind and element kind.

    ``frame_kind`` is 'malformed' (not a JSON array), 'empty' ('[]') or 'array';
    ``is_control`` marks elements whose tag ``T`` is present and not 'n'. Malformed and
    empty frames keep one row with a null ``pos`` so that per-frame metrics can count them.
    Columns of the frames named in ``carried`` are kept too.
    """
    arr = F.from_json(F.col("value"), "array<string>")
    exploded = spread(frames).select(
        "frame_id", "value", *carried,
        F.when(arr.isNull(), F.lit(MALFORMED)).when(F.size(arr) == 0, F.lit("empty"))
         .otherwise(F.lit("array")).alias("frame_kind"),
        F.posexplode_outer(arr).alias("pos", "elem"),
    )
    raw = F.from_json(F.col("elem"), FRAME_ELEMENT_RAW)
    raw_id = raw["id"]
    ident = F.when(raw_id.rlike(r"^\s*-?[0-9]+\s*$"), F.expr("try_cast(trim(_raw.id) AS BIGINT)"))
    symbols = F.from_json(raw["symbols"], "array<string>")
    created = F.expr("try_cast(_raw.created_at AS TIMESTAMP)")
    updated = F.expr("try_cast(_raw.updated_at AS TIMESTAMP)")
    missing = F.lit(False)
    for name in REQUIRED_ARTICLE_FIELDS:
        missing = missing | raw[name].isNull()
    bad = ident.isNull() | created.isNull() | updated.isNull() | symbols.isNull()
    reason = (F.when(F.col("frame_kind") == MALFORMED, F.lit(MALFORMED))
               .when(missing, F.lit(MISSING_FIELD))
               .when(bad, F.lit(BAD_TYPE)))
    return (exploded.withColumn("_raw", raw)
            .select(
                "frame_id", "value", *carried, "frame_kind", F.col("pos").cast("int").alias("pos"),
                (F.col("_raw.T").isNotNull() & (F.col("_raw.T") != "n")).alias("is_control"),
                ident.alias("id"), F.col("_raw.headline").alias("headline"),
                F.col("_raw.summary").alias("summary"), F.col("_raw.author").alias("author"),
                created.alias("created_at"), updated.alias("updated_at"), F.col("_raw.url").alias("url"),
                F.col("_raw.content").alias("content"), symbols.alias("symbols"),
                F.col("_raw.source").alias("source"), reason.alias("reject_reason")))


def article_elements(elements: DataFrame) -> DataFrame:
    """Drop control messages and empty frames; malformed frames stay as one rejected row."""
    return elements.where((F.col("frame_kind") != "empty") & ~F.coalesce(F.col("is_control"), F.lit(False)))


def parse_articles(frames: DataFrame, strict: bool = False) -> DataFrame:
    """Flatten frames into typed articles with a ``reject_reason`` (null when valid).

    With ``strict`` the job fails on the first rejected element instead of keeping it.
    """
    out = article_elements(parse_frame_elements(frames)).select(
        "frame_id", "pos", *ARTICLE_COLUMNS, "reject_reason")
    if strict:
        message = F.concat(F.lit("rejected frame element: frame "), F.col("frame_id").cast("string"),
                           F.lit(" pos "), F.coalesce(F.col("pos").cast("string"), F.lit("-")),
                           F.lit(": "), F.col("reject_reason"))
        out = out.withColumn("reject_reason",
                             F.when(F.col("reject_reason").isNotNull(), F.raise_error(message)))
    return out


def quarantine(elements: DataFrame) -> DataFrame:
    """Rejected frame elements and malformed frames with their reason and raw frame text."""
    return (article_elements(elements).where(F.col("reject_reason").isNotNull())
            .select("frame_id", "pos", F.col("reject_reason").alias("reason"), "value"))


def accepted_articles(elements: DataFrame) -> DataFrame:
    return article_elements(elements).where(F.col("reject_reason").isNull()).select("frame_id", "pos", *ARTICLE_COLUMNS)


def is_valid_article() -> Column:
    """A landed article is valid when every required field is present."""
    ok = F.lit(True)
    for name in REQUIRED_ARTICLE_FIELDS:
        ok = ok & F.col(name).isNotNull()
    return ok


def split_valid(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid articles, rejected articles with a reason) of a landed article table."""
    missing = [F.when(F.col(n).isNull(), F.lit(n)) for n in REQUIRED_ARTICLE_FIELDS]
    rejected = (articles.where(~is_valid_article())
                .withColumn("reason", F.lit(MISSING_FIELD))
                .withColumn("missing", F.concat_ws(",", *missing)))
    return articles.where(is_valid_article()), rejected


def article_to_document(articles: DataFrame) -> DataFrame:
    """Valid articles as documents: content-hash id, three cleaned text fields, metadata."""
    headline = clean_news_text("headline")
    summary = clean_news_text("summary")
    body = clean_news_text(html_to_text("content"))
    return (spread(articles.where(is_valid_article()))
            .select(content_id("content").alias("doc_id"), F.col("id").alias("article_id"), "updated_at",
                    headline.alias("headline"), summary.alias("summary"), body.alias("_body"),
                    "url", "symbols", "author", "created_at")
            .select("doc_id", "article_id", "updated_at",
                    F.array("headline", "summary", "_body").alias("text"),
                    "headline", "summary", "url", "symbols", "author", "created_at"))


def feed_to_document(feed: DataFrame) -> DataFrame:
    """Sentiment feed items as two-field documents [title, content], both cleaned, no HTML step."""
    return (spread(feed).select("item_id", content_id("content").alias("doc_id"),
                        clean_news_text("title").alias("headline"), clean_news_text("content").alias("_body"),
                        "date")
            .select("item_id", "doc_id", F.array("headline", "_body").alias("text"), "headline", "date"))


def polarity_label(p) -> Column:
    """'Negative' below zero, 'Neutral' at zero (-0.0 included), 'Positive' above, else null."""
    p = F.col(p) if isinstance(p, str) else p
    return F.when(p < 0, F.lit("Negative")).when(p == 0, F.lit("Neutral")).when(p > 0, F.lit("Positive"))


def sentiment_label(feed: DataFrame) -> DataFrame:
    return feed.select("item_id", F.col("title").alias("headline"), "date", "content",
                       polarity_label(F.col("sentiment.polarity")).alias("sentiment"))


def lookback_filter(articles: DataFrame, as_of: dt.datetime | str | None = None, days: int = 4,
                    column: str = "created_at") -> DataFrame:
    """Rows with ``as_of - days <= column <= as_of`` (UTC); ``as_of`` defaults to now."""
    end = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(days))
    return articles.where(F.col(column).between(start, end))


# Subscriptions up to this many symbols are compiled into the filter expression. Building
# and planning a filter over 10,000 literal symbols took about 6 s, over 100,000 about a
# minute; larger subscriptions are matched by a join.
MAX_INLINE_SYMBOLS = 10_000


def symbol_subscription(articles: DataFrame, subscription="*", symbol_col: str = "symbol") -> DataFrame:
    """Articles sharing an exact symbol with the subscription; '*' keeps every row.

    ``subscription`` is '*', a list of symbols or a DataFrame with a ``symbol`` column.
    A subscription of checked, bounded size becomes one ``arrays_overlap`` filter. A larger
    one is first cut to the symbols that occur in the articles, which is usually small
    enough for the same filter; only beyond that are rows matched by an equi-join on
    their exploded symbols. No side is broadcast without a bound and no pairs are formed.
    """
    if isinstance(subscription, str):
        if subscription == "*":
            return articles
        subscription = [subscription]
    if not isinstance(subscription, DataFrame) and len(subscription) > MAX_INLINE_SYMBOLS:
        subscription = articles.sparkSession.createDataFrame([(s,) for s in subscription], f"{symbol_col} STRING")
    if isinstance(subscription, DataFrame):
        symbols_df = subscription.select(F.col(symbol_col).alias("symbol")).where(F.col("symbol").isNotNull()).distinct()
        if not symbols_df.where(F.col("symbol") == "*").isEmpty():
            return articles
        bounded = symbols_df.limit(MAX_INLINE_SYMBOLS + 1).collect()
        if len(bounded) <= MAX_INLINE_SYMBOLS:
            subscription = [r["symbol"] for r in bounded]
        else:
            return _subscription_by_join(articles, symbols_df)
    return _subscription_inline(articles, subscription)


def _subscription_inline(articles: DataFrame, subscription) -> DataFrame:
    symbols = sorted(set(s for s in subscription if s is not None))
    if "*" in symbols:
        return articles
    if not symbols:
        return articles.limit(0)
    wanted = F.array(*[F.lit(s) for s in symbols])
    return articles.where(F.coalesce(F.arrays_overlap(F.col("symbols"), wanted), F.lit(False)))


def _subscription_by_join(articles: DataFrame, symbols_df: DataFrame) -> DataFrame:
    present = (articles.select(F.explode("symbols").alias("symbol")).distinct()
               .join(symbols_df, "symbol", "left_semi"))
    bounded = present.limit(MAX_INLINE_SYMBOLS + 1).collect()
    if len(bounded) <= MAX_INLINE_SYMBOLS:
        return _subscription_inline(articles, [r["symbol"] for r in bounded])
    # Row ids are fixed by a checkpoint, so both uses of them see the same numbering.
    keyed = cut_lineage(articles.withColumn("_row", F.monotonically_increasing_id()))
    hits = (keyed.select("_row", F.explode("symbols").alias("symbol"))
            .join(symbols_df, "symbol", "left_semi").select("_row").distinct())
    return keyed.join(hits, "_row", "left_semi").drop("_row")


def _micros(ts) -> Column:
    return F.unix_micros(F.lit(ts).cast("timestamp"))


def _quotient(a: Column, b) -> Column:
    """Whole part of a / b; decimal division alone would round before it is cut."""
    return ((a - a % b) / b).cast("bigint")


def slice_table(spark: SparkSession, from_ts, to_ts, n: int) -> DataFrame:
    """Slices 0..n-1 of [from_ts, to_ts]: half-open, except the last, which includes to_ts."""
    if n < 1:
        raise ValueError("n must be at least 1")
    lo, hi = _micros(from_ts), _micros(to_ts)
    span = (hi - lo).cast("decimal(38,0)")
    i = F.col("id").cast("decimal(38,0)")
    start, end = lo + _quotient(i * span, n), lo + _quotient((i + 1) * span, n)
    return spark.range(n).select(F.col("id").cast("int").alias("slice"),
                                 F.timestamp_micros(start).alias("start"), F.timestamp_micros(end).alias("end"))


def slice_of(ts_col, from_ts, to_ts, n: int) -> Column:
    """Slice number of a time in [from_ts, to_ts] by integer arithmetic; null outside."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    lo, hi = _micros(from_ts), _micros(to_ts)
    span = (hi - lo).cast("decimal(38,0)")
    d = (F.unix_micros(ts) - lo).cast("decimal(38,0)")
    idx = F.least(_quotient((d + 1) * n - 1, span), F.lit(n - 1)).cast("int")
    return F.when((ts >= F.lit(from_ts).cast("timestamp")) & (ts <= F.lit(to_ts).cast("timestamp")), idx)


def label_slices(articles: DataFrame, from_ts, to_ts, n: int, column: str = "created_at") -> DataFrame:
    """Articles in [from_ts, to_ts] with their slice number."""
    return (articles.withColumn("slice", slice_of(column, from_ts, to_ts, n))
            .where(F.col("slice").isNotNull()))
