"""The live search index and the removal of stale passages, against plain statements of both."""

import datetime as dt
import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from finpassage import jobs
from finpassage.operators import articles as art
from finpassage.sources.tables import read_table

POINT = "id BIGINT, vector ARRAY<FLOAT>, version INT"


def article(key, day, *paragraphs, headline="head"):
    """A made-up valid article with its paragraphs in the headline, summary and body."""
    at = dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc)
    summary, content = (*paragraphs, "", "")[:2]
    return (key, "n", headline, summary, "desk", at, at, None, content, ["A"], "feed", at)


@pytest.fixture
def history(spark, tables):
    schema = read_table(spark, tables, "news_articles").schema
    return lambda rows: spark.createDataFrame(rows, schema)


def test_stale_passages_of_the_landed_news_equal_a_plain_statement(spark, small_tables):
    got = {r.chunk_id: tuple(r) for r in jobs.retire_stale_passages(spark, small_tables).collect()}
    articles = read_table(spark, small_tables, "news_articles")
    latest = {}
    for r in articles.where(art.is_valid_article()).select("id", "updated_at").collect():
        latest[r.id] = max(latest.get(r.id, r.updated_at), r.updated_at)
    want = {}
    for r in jobs.build_points(spark, small_tables).select("chunk_id", "article_id", "updated_at", "field_idx", "chunk_idx", "text").collect():
        if r.updated_at == latest[r.article_id]:
            want[r.chunk_id] = max(want.get(r.chunk_id, tuple(r)), tuple(r))
    assert got == want


def _files(path):
    return {name for _, _, names in os.walk(path) for name in names}


class NumberedEmbedder:
    """A stand-in model whose vectors tell which run made them; it can fail on texts of one letter."""

    dim = 1

    def __init__(self, run, fails=False):
        self.run, self.fails = run, fails

    def embed_column(self, text):
        works = F.col(text).isNotNull() & ((F.char_length(text) > 1) | F.lit(not self.fails))
        return F.struct(F.when(works, F.array(F.lit(self.run).cast("float"))).alias("vector"),
                        F.when(~works, F.lit("failed")).alias("embed_error"))
