"""Small hand-built inputs with known answers, odd rows included."""

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from finpassage.functions.text import clean_news_text, clean_qa_text, content_id, html_to_text
from finpassage.functions.tokens import RegexTokenizer
from finpassage.operators import articles as art
from finpassage.operators import chunks as chk
from finpassage.operators import ordering as order
from finpassage.operators import profile as prof
from finpassage.operators.filters import keyword_filter


def test_html_to_text(spark):
    rows = [('<script>var t="</p>";</script><p>a<br>b<p>&amp;lt;',), ("plain text",), ("",), (None,),
            ("<!-- x --><DIV>Up</DIV><Style>p{}</style>&#39;q&#x41;",), ("<p>a<span>b</span>c</p><p>  </p>",)]
    got = [r[0] for r in spark.createDataFrame(rows, "h string").select(html_to_text("h")).collect()]
    assert got == ["a b &lt;", "plain text", "", None, "Up 'qA", "abc"]


def test_article_fixture_text(spark):
    content = ('<p>Acme (X:<a href="/q">ACM</a>) rose.</p><ul>\r\n\t<li><b>Price:</b>&nbsp;up &amp; steady</li>'
               '\r\n</ul>')
    df = spark.createDataFrame([("Acme&#39;s café opens", "\n\tShares rose.\n", content)], "h string, s string, c string")
    got = df.select(clean_news_text("h"), clean_news_text("s"), clean_news_text(html_to_text("c"))).first()
    assert list(got) == ["Acme&#39;s caf opens", "Shares rose.", "Acme (X:ACM) rose. Price:up & steady"]


def test_clean_news_text(spark):
    rows = [(" naïve it’s &apos;ok&apos; ",), ("é a",), ("xâ\u0080\u0099s",), (None,), ("　 a\tb \x1c",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(clean_news_text("s")).collect()]
    assert got == ["nave its 'ok'", " a", "x's", None, "a\tb"]


def test_clean_qa_text_idempotent(spark):
    rows = [(" a\n\nb  c\td ",), (" x  y\n",), (None,), ("",)]
    df = spark.createDataFrame(rows, "s string")
    once = [r[0] for r in df.select(clean_qa_text("s").alias("s")).collect()]
    twice = [r[0] for r in df.select(clean_qa_text(clean_qa_text("s")).alias("s")).collect()]
    assert once == ["a b c\td", "x y", None, ""]
    assert once == twice


def test_content_id(spark):
    got = spark.range(1).select(content_id(F.lit("")), content_id(F.lit("é"))).first()
    assert got[0] == "d41d8cd98f00b204e9800998ecf8427e"
    assert got[1] == hashlib.md5("é".encode("utf-8")).hexdigest()


def test_token_count_example(spark):
    tok = RegexTokenizer()
    got = spark.range(1).select(tok.count(F.lit("ROI, 5%?")), tok.count(F.lit(None).cast("string"))).first()
    assert list(got) == [5, 0]


def _frame(spark, values):
    return spark.createDataFrame([(i, dt.datetime(2024, 3, 1), v) for i, v in enumerate(values)],
                                 "frame_id BIGINT, received_at TIMESTAMP, value STRING")


ARTICLE = ('{"T": "n", "id": %s, "headline": "H", "summary": "S", "author": "A", '
           '"created_at": "2024-01-02T09:00:00Z", "updated_at": "2024-01-02T09:00:05Z", %s'
           '"content": "<p>x</p>", "symbols": ["ACM"], "source": "wire", "extra": 1}')


def test_parse_articles(spark):
    values = ["[" + ARTICLE % ('"12"', '"url": null, ') + "]",
              "[" + ARTICLE % ("13", "") + "]",
              "[" + (ARTICLE % ("14", "")).replace('"content": "<p>x</p>", ', "") + "]",
              "[" + ARTICLE % ("15", "")[:40],
              "[]",
              '[{"T": "success", "msg": "connected"}]',
              "[" + (ARTICLE % ("16", "")).replace("2024-01-02T09:00:00Z", "yesterday") + "]"]
    out = {r["frame_id"]: r for r in art.parse_articles(_frame(spark, values)).collect()}
    assert out[0]["id"] == 12 and out[0]["reject_reason"] is None
    assert out[0]["created_at"] == dt.datetime(2024, 1, 2, 9, 0)
    assert out[1]["reject_reason"] is None and out[1]["url"] is None
    assert out[2]["reject_reason"] == art.MISSING_FIELD
    assert out[3]["reject_reason"] == art.MALFORMED and out[3]["pos"] is None
    assert 4 not in out and 5 not in out
    assert out[6]["reject_reason"] == art.BAD_TYPE
    quarantined = art.quarantine(art.parse_frame_elements(_frame(spark, values))).collect()
    assert sorted(r["frame_id"] for r in quarantined) == [2, 3, 6]


def test_parse_articles_strict(spark):
    values = ["[" + (ARTICLE % ("14", "")).replace('"content": "<p>x</p>", ', "") + "]"]
    with pytest.raises(Exception, match="rejected frame element"):
        art.parse_articles(_frame(spark, values), strict=True).collect()


def test_sentiment_label(spark):
    df = spark.createDataFrame([(1, -0.2), (2, 0.0), (3, 0.001), (4, None), (5, -0.0)], "item_id BIGINT, p DOUBLE")
    got = [r[0] for r in df.orderBy("item_id").select(art.polarity_label("p")).collect()]
    assert got == ["Negative", "Neutral", "Positive", None, "Neutral"]


def test_symbol_subscription(spark):
    df = spark.createDataFrame([(1, ["A", "B"]), (2, ["C"]), (3, []), (4, None), (5, [" A", "a"])],
                               "id INT, symbols ARRAY<STRING>")
    assert [r.id for r in art.symbol_subscription(df, ["A", "B"]).collect()] == [1]
    assert art.symbol_subscription(df, "*").count() == 5
    watch = spark.createDataFrame([("A",), ("B",)], "symbol STRING")
    assert [r.id for r in art.symbol_subscription(df, watch).collect()] == [1]
    assert [r.id for r in art._subscription_by_join(df, watch).collect()] == [1]


def test_time_slices(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, 0, 59, 30)), (2, dt.datetime(2024, 1, 1, 1)),
                                (3, dt.datetime(2024, 1, 1, 4)), (4, dt.datetime(2024, 1, 1, 4, 0, 1))],
                               "id INT, created_at TIMESTAMP")
    got = {r.id: r.slice for r in art.label_slices(df, "2024-01-01T00:00:00", "2024-01-01T04:00:00", 4).collect()}
    assert got == {1: 0, 2: 1, 3: 3}
    table = art.slice_table(spark, "2024-01-01T00:00:00", "2024-01-01T04:00:00", 3).orderBy("slice").collect()
    assert table[0]["start"] == dt.datetime(2024, 1, 1) and table[-1]["end"] == dt.datetime(2024, 1, 1, 4)
    assert all(a["end"] == b["start"] for a, b in zip(table, table[1:]))


class WordLength:
    """Weighs each word by its number of characters."""

    def count_words(self, words):
        return F.transform(words, lambda w: F.length(w))


def test_chunking_resets_count(spark):
    docs = spark.createDataFrame([(1, ["aaa bbb ccc d", "", None, "toolongword x"])], "id INT, text ARRAY<STRING>")
    rows = chk.chunk_text_fields(docs, budget=5, tokenizer=WordLength()).orderBy("field_idx", "chunk_idx").collect()
    assert [(r.field_idx, r.chunk_text, r.n_tokens, r.oversize) for r in rows] == [
        (0, "aaa", 3, False), (0, "bbb", 3, False), (0, "ccc d", 4, False),
        (3, "toolongword", 11, True), (3, "x", 1, False)]


def test_points_have_own_text_and_dedup(spark):
    docs = spark.createDataFrame(
        [("d1", 1, dt.datetime(2024, 1, 1), ["x", "y"], "h", "s", None, ["A"], "au", dt.datetime(2024, 1, 1)),
         ("d2", 2, dt.datetime(2024, 1, 2), ["x", "z"], "h", "s", None, ["A"], "au", dt.datetime(2024, 1, 1))],
        "doc_id STRING, article_id BIGINT, updated_at TIMESTAMP, text ARRAY<STRING>, headline STRING, "
        "summary STRING, url STRING, symbols ARRAY<STRING>, author STRING, created_at TIMESTAMP")
    points = chk.build_points(docs)
    assert sorted(r.text for r in points.collect()) == ["x", "x", "y", "z"]
    for ordered in (points, points.orderBy(F.desc("article_id"))):
        won = {r.text: r for r in chk.chunk_dedup(ordered).collect()}
        assert won["x"].article_id == 2 and won["x"].copies == 2


def _unit(deg):
    r = math.radians(deg)
    return [float(math.cos(r)), float(math.sin(r))]


def test_top_k_and_split(spark):
    df = spark.createDataFrame([(0, 5), (1, 9), (2, 9), (3, 1)], "row_id BIGINT, total_tokens BIGINT")
    assert [(r["rank"], r.row_id) for r in order.top_k_by_tokens(df, 2).collect()] == [(1, 1), (2, 2)]
    eleven = spark.range(11).withColumnRenamed("id", "row_id")
    sizes = dict(order.train_test_split(eleven, 0.2).groupBy("split").count().collect())
    assert sizes == {"train": 8, "test": 3}
    assert order.split_test_size(15, 0.2) == 3


def test_histogram_and_stats(spark):
    df = spark.createDataFrame([(i, 0, v, v) for i, v in enumerate(range(5))],
                               "row_id BIGINT, instruction_tokens BIGINT, input_tokens BIGINT, output_tokens BIGINT")
    df = df.withColumn("total_tokens", F.col("input_tokens") + F.col("output_tokens"))
    hist = prof.token_histogram(df, 2).where("field = 'input'").orderBy("bin").collect()
    assert [r["count"] for r in hist] == [2, 3]
    one = spark.createDataFrame([(i, 0, v, v, 2 * v) for i, v in enumerate([1, 2, 3, 4])],
                                "row_id BIGINT, instruction_tokens BIGINT, input_tokens BIGINT, output_tokens BIGINT, "
                                "total_tokens BIGINT")
    st = prof.token_stats(one).where("field = 'input'").first()
    assert (st["mean"], st["p25"], st["p50"], st["p75"]) == (2, 1.75, 2.5, 3.25)
    flat = spark.createDataFrame([(0, 0, 7, 7, 14)], one.schema)
    hist = prof.token_histogram(flat, 2).where("field = 'input'").orderBy("bin").collect()
    assert [(r.lo, r.hi, r["count"]) for r in hist] == [(6.5, 7.0, 0), (7.0, 7.5, 1)]


def test_perplexity(spark):
    df = spark.createDataFrame([(1, [1.0, 1.0, 1.0]), (2, [3.0]), (3, None), (4, [])], "row_id BIGINT, nll ARRAY<DOUBLE>")
    got = prof.perplexity(df).first()
    assert abs(got.perplexity - math.exp(1.5)) < 1e-9 and got.n_tokens == 4
    empty = spark.createDataFrame([(1, None)], "row_id BIGINT, nll ARRAY<DOUBLE>")
    assert tuple(prof.perplexity(empty).first()) == (None, 0)


def test_keyword_filter(spark):
    df = spark.createDataFrame([(1, "heroic", None), (2, None, "TAX due"), (3, "rain", "sun"), (4, "a.b", "x")],
                               "row_id BIGINT, input STRING, output STRING")
    assert sorted(r.row_id for r in keyword_filter(df, ["ROI", "tax"]).collect()) == [1, 2]
    assert [r.row_id for r in keyword_filter(df, ["a.b"]).collect()] == [4]
    assert [r.row_id for r in keyword_filter(df, ["ROI", "tax"], whole_word=True).collect()] == [2]
