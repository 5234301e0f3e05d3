"""Named jobs over the landed ``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels`` tables.

Each function takes (spark, tables_dir), runs one operation over its whole table and returns
the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finpassage.functions.tokens import RegexTokenizer
from finpassage.llm import (contamination, language, near_duplicates, packing, passages, quality, ranking, substrings,
                            token_files, topk, toxicity)
from finpassage.llm.labelled import in_fold
from finpassage.session import scratch_path
from finpassage.sources.tables import read_table


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = in_fold("doc_id", 5, 0)
    model = language.train(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.train(docs, read_table(spark, tables_dir, "labels"))
    return quality.score(docs, model).select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches of every 50th vector among all others, by integer inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), topk.scaled_integers("embedding"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, cut into context windows, and the training batch of each piece."""
    return packing.pack(read_table(spark, tables_dir, "documents"), RegexTokenizer().count("text"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items."""
    return contamination.contaminated(read_table(spark, tables_dir, "documents"),
                                      read_table(spark, tables_dir, "benchmark"))


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier documents."""
    return substrings.remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept_text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 35-word passages that occur more than once."""
    return passages.remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept_text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies, by word pairs, that every document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), size=2)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return ranking.rank(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def tokenized_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place, length and checksum of every document in token files that are written and read back.

    Without a path, the tokenizer is ``byte_bpe_50k.json`` in the folder that the environment variable
    TOKENIZER_DIR names. Id 2 ends each document.
    """
    folder = scratch_path(spark, "tokens")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), folder,
                             tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_files.read_tokens(spark, folder, with_ids=False)
