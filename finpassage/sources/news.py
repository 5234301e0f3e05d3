"""Landed news: article history, live feed frames and the sentiment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from finpassage.operators.ordering import ordered_offsets
from finpassage.schemas import NEWS_ARTICLE, NEWS_FRAME, SENTIMENT_ITEM
from finpassage.session import cut_lineage
from finpassage.sources.records import write_json_records

_PAGE_ARTICLE = StructType([f for f in NEWS_ARTICLE.fields if f.name != "fetched_at"])
HISTORY_PAGE = StructType([StructField("page_token", StringType()), StructField("news", ArrayType(_PAGE_ARTICLE)),
                           StructField("next_page_token", StringType())])
#: Times in pages may have microseconds, milliseconds or neither.
PAGE_TIMES = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS][XXX]"


class UnreadableHistoryError(RuntimeError):
    pass


def read_article_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed articles in Parquet with the fixed article schema; a mismatch fails clearly."""
    df = spark.read.parquet(path)
    have = {f.name: f.dataType for f in df.schema.fields}
    for field in NEWS_ARTICLE.fields:
        if field.name in have and have[field.name] != field.dataType:
            raise UnreadableHistoryError(
                f"{path}: column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    missing = [f.name for f in NEWS_ARTICLE.fields if f.name not in have and f.name not in ("T", "url", "fetched_at")]
    if missing:
        raise UnreadableHistoryError(f"{path}: missing article columns {missing}")
    return df.select(*[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in NEWS_ARTICLE.fields])


def read_history_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed history pages: JSON lines with the token that each was asked for with, its articles
    (``news``) and the token of the page after it.

    Pages are read in FAILFAST mode, so a page that does not parse stops the job with the
    file named in the error instead of silently losing its articles.
    """
    return spark.read.schema(HISTORY_PAGE).options(mode="FAILFAST", timestampFormat=PAGE_TIMES).json(path)


def follow_pages(links: DataFrame, starts: DataFrame) -> DataFrame:
    """The pages (``slice``, ``page_token``) that each slice reaches from its first page in ``starts``.

    ``links`` names the page after each page. All slices go at once, and every round doubles
    the distance looked ahead, so a chain of a million pages takes 20 rounds. A chain that comes back
    to one of its own pages ends there.
    """
    jumps, reached, known = links.dropna(), cut_lineage(starts), 0
    while (n := reached.count()) > known:
        known = n
        further = reached.join(jumps, "page_token").select("slice", F.col("next_page_token").alias("page_token"))
        reached = cut_lineage(reached.unionByName(further).distinct())
        onward = jumps.select(F.col("page_token").alias("next_page_token"), F.col("next_page_token").alias("_after"))
        jumps = cut_lineage(jumps.join(onward, "next_page_token").select("page_token", F.col("_after").alias("next_page_token")))
    return reached


def load_history_pages(pages: DataFrame, starts: DataFrame, report_path: str | None = None) -> DataFrame:
    """The articles of every time slice, read along its chain of pages; one row per article on a page.

    ``starts`` holds the token of each slice's first page. A slice ends at a page without a next
    token or without articles. A token that no page has, and a page that was landed twice, are
    errors. The numbers of pages and articles per slice go to ``report_path``.
    """
    size = F.greatest(F.coalesce(F.size("news"), F.lit(0)), F.lit(0)).alias("articles")
    links = cut_lineage(pages.select("page_token", "next_page_token", size))
    twice = links.groupBy("page_token").count().where("count > 1").limit(5).collect()
    if twice:
        raise UnreadableHistoryError(f"history pages landed more than once: {[r.page_token for r in twice]}")
    follow = F.when(F.col("articles") > 0, F.col("next_page_token")).alias("next_page_token")
    reached = follow_pages(links.select("page_token", follow), starts.select("slice", "page_token"))
    missing = reached.join(links, "page_token", "left_anti").limit(5).collect()
    if missing:
        raise UnreadableHistoryError(f"missing history pages: {[f'{r.page_token} of slice {r.slice}' for r in missing]}")
    if report_path:
        write_json_records(reached.join(links, "page_token").groupBy("slice").agg(
            F.count("*").alias("pages"), F.sum("articles").alias("articles")), report_path)
    return pages.join(reached, "page_token").select("slice", F.inline("news"))


def news_history_scan(articles: DataFrame, from_ts, to_ts) -> DataFrame:
    """Articles with from_ts <= created_at < to_ts and their 1-based position in
    (created_at, id) order. Equal keys take consecutive positions in scan order."""
    lo, hi = F.lit(from_ts).cast("timestamp"), F.lit(to_ts).cast("timestamp")
    in_range = articles.where((F.col("created_at") >= lo) & (F.col("created_at") < hi))
    order = [F.col(c) for c in ("created_at", "id", "_tie")]
    placed = ordered_offsets(in_range.withColumn("_tie", F.monotonically_increasing_id()), order)
    return placed.select((F.col("_start") + 1).alias("position"), *[f.name for f in NEWS_ARTICLE.fields])


def read_frame_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NEWS_FRAME).parquet(path)


def read_sentiment_files(spark: SparkSession, path: str) -> DataFrame:
    """Items of landed sentiment responses (each file one JSON array) with polarity flattened.

    A file is one JSON document, so a file that does not parse is one malformed record and
    is dropped whole; the other files are read.
    """
    raw = spark.read.schema(SENTIMENT_ITEM).option("multiLine", True).option("mode", "DROPMALFORMED").json(path)
    return raw.select("item_id", "ticker", "title", "content", "date", F.col("sentiment.polarity").alias("polarity"))
