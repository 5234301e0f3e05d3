"""Schemas of the landed inputs and of the records the jobs exchange."""

from pyspark.sql.types import (ArrayType, DoubleType, FloatType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

ARTICLE_FIELDS = ("id", "headline", "summary", "author", "created_at", "updated_at", "url", "content",
                  "symbols", "source")
# Every article field but url must be present and non-null.
REQUIRED_ARTICLE_FIELDS = ("id", "headline", "summary", "author", "created_at", "updated_at", "content",
                           "symbols", "source")

NEWS_ARTICLE = StructType([
    StructField("id", LongType()),
    StructField("T", StringType()),
    StructField("headline", StringType()),
    StructField("summary", StringType()),
    StructField("author", StringType()),
    StructField("created_at", TimestampType()),
    StructField("updated_at", TimestampType()),
    StructField("url", StringType()),
    StructField("content", StringType()),
    StructField("symbols", ArrayType(StringType())),
    StructField("source", StringType()),
    StructField("fetched_at", TimestampType()),
])

NEWS_FRAME = StructType([
    StructField("frame_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("value", StringType()),
])

# One element of a frame, every field read as raw JSON text so that absent, null and
# unreadable values can be told apart.
FRAME_ELEMENT_RAW = StructType([StructField(n, StringType()) for n in ("T",) + ARTICLE_FIELDS])

SENTIMENT_ITEM = StructType([
    StructField("item_id", LongType()),
    StructField("ticker", StringType()),
    StructField("title", StringType()),
    StructField("content", StringType()),
    StructField("date", StringType()),
    StructField("sentiment", StructType([StructField("polarity", DoubleType())])),
])

QA_RECORD = StructType([
    StructField("row_id", LongType()),
    StructField("instruction", StringType()),
    StructField("input", StringType()),
    StructField("output", StringType()),
    StructField("chat_history", StringType()),
])

QA_RECORD_WITH_SPLIT = StructType(QA_RECORD.fields + [StructField("split", StringType())])

QA_VECTOR = StructType([StructField("row_id", LongType()), StructField("vector", ArrayType(FloatType()))])

QA_TOKENS = StructType([
    StructField("row_id", LongType()),
    StructField("ids", ArrayType(IntegerType())),
    StructField("nll", ArrayType(DoubleType())),
])
