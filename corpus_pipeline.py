"""Turn the ``documents`` table into training batches, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the same
columns; the last returns the training batch of every piece of a document. Between stages the
documents are written as Parquet, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpassage.functions.tokens import RegexTokenizer
from finpassage.llm import contamination, language, near_duplicates, packing, substrings
from finpassage.session import scratch_path
from finpassage.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts, texts without a letter, and
    texts for which no language is likelier than all others together.

    The model learns from the documents' own language labels; without any label, every text
    with a letter stays. Rows that share an id are each judged by their own text.
    """
    found = language.identify(docs, language.train(docs), carry=tuple(docs.columns))
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(F.col("lang_pred").isNull() | known).select("carried.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Where an id has several rows, equal rows count once. Documents without an id stay.
    """
    found = near_duplicates.near_duplicates(docs)
    kept = docs.join(found.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = found.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null").select("doc_id")
    return (kept.join(repeated, "doc_id", "left_anti")
            .unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates()))


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut strings of 50 bytes that an earlier document has; drop documents of which nothing is left."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    found = substrings.remove_repeats(docs, carry=others)
    left = found.where((F.col("n_removed") == 0) | (F.trim("kept_text") != ""))
    return left.select("doc_id", F.col("kept_text").alias("text"), *(F.col(f"carried.`{c}`") for c in others),
                       F.length("kept_text").cast("long").alias("n_chars")).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = contamination.contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut documents into context windows and assign these to training batches."""
    return packing.pack(docs, RegexTokenizer().count("text"))


STAGES = [("language", known_language), ("near_duplicates", one_of_each), ("repeated_text", without_repeats),
          ("benchmarks", without_benchmarks), ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
