"""Properties of the order-sensitive and fold-based jobs over generated inputs."""

import datetime as dt
import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from finpassage.operators import articles as art
from finpassage.operators import chunks as chk
from finpassage.operators import ordering as order

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])

# Words: letter runs, digits, punctuation and empty strings (from doubled spaces).
WORD = st.one_of(st.text(alphabet="abcé", min_size=1, max_size=6), st.sampled_from(["", "42", "a,b", "--", "x.y.z"]))
TEXT = st.lists(WORD, min_size=0, max_size=40).map(" ".join)


def _token_count(word):
    import regex
    return len(regex.findall(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\p{White_Space}]", word))


@SETTINGS
@given(texts=st.lists(TEXT, min_size=1, max_size=8), budget=st.integers(min_value=1, max_value=12))
def test_chunks_fit_the_budget_and_keep_every_word(spark, texts, budget):
    docs = spark.createDataFrame([(i, [t]) for i, t in enumerate(texts)], "doc_id INT, text ARRAY<STRING>")
    chunks = chk.chunk_text_fields(docs, budget=budget).collect()
    by_doc = {}
    for r in chunks:
        by_doc.setdefault(r.doc_id, []).append(r)
    for i, t in enumerate(texts):
        rows = sorted(by_doc.get(i, []), key=lambda r: r.chunk_idx)
        if sum(_token_count(w) for w in t.split(" ")) == 0:
            assert rows == []
            continue
        assert [r.chunk_idx for r in rows] == list(range(len(rows)))
        assert " ".join(r.chunk_text for r in rows) == t
        for r in rows:
            assert r.n_tokens == sum(_token_count(w) for w in r.chunk_text.split(" "))
            assert r.n_tokens <= budget or (r.oversize and len([w for w in r.chunk_text.split(" ")
                                                                 if _token_count(w)]) == 1)


@SETTINGS
@given(start=st.integers(min_value=0, max_value=10**15), span=st.integers(min_value=1, max_value=10**12),
       n=st.integers(min_value=1, max_value=9), probes=st.lists(st.floats(0, 1), min_size=1, max_size=20))
def test_slices_cover_the_range_once(spark, start, span, n, probes):
    lo = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=start)
    hi = lo + dt.timedelta(microseconds=span)
    fmt = "%Y-%m-%d %H:%M:%S.%f"
    table = sorted(tuple(r) for r in art.slice_table(spark, lo.strftime(fmt), hi.strftime(fmt), n).collect())
    assert [s for s, _, _ in table] == list(range(n))
    assert table[0][1] == lo and table[-1][2] == hi
    assert all(table[i][2] == table[i + 1][1] for i in range(n - 1))
    times = [lo + dt.timedelta(microseconds=int(p * span)) for p in probes]
    df = spark.createDataFrame([(t,) for t in times], "created_at TIMESTAMP_NTZ").select(
        F.col("created_at").cast("timestamp").alias("created_at"))
    got = df.select("created_at", art.slice_of("created_at", lo.strftime(fmt), hi.strftime(fmt), n).alias("s")).collect()
    for r in got:
        t = r.created_at.replace(tzinfo=None) if r.created_at.tzinfo else r.created_at
        s, a, b = table[r.s]
        assert a <= t < b or (s == n - 1 and t == b)


@SETTINGS
@given(ids=st.sets(st.integers(min_value=-10**6, max_value=10**6), min_size=1, max_size=60),
       share=st.sampled_from([0.0, 0.1, 0.2, 0.5, 0.99]), parts=st.integers(min_value=1, max_value=5))
def test_split_is_exact_disjoint_and_complete(spark, ids, share, parts):
    df = spark.createDataFrame([(i,) for i in ids], "row_id BIGINT").repartition(parts)
    got = {r.row_id: r.split for r in order.train_test_split(df, share, 42).collect()}
    assert set(got) == ids
    assert sum(1 for s in got.values() if s == "test") == math.ceil(round(share * len(ids), 9))


@SETTINGS
@given(ids=st.sets(st.integers(min_value=0, max_value=10**9), min_size=1, max_size=50),
       parts=st.integers(min_value=1, max_value=6), ranges=st.integers(min_value=1, max_value=5))
def test_positions_do_not_depend_on_partitioning(spark, ids, parts, ranges):
    df = spark.createDataFrame([(i,) for i in ids], "row_id BIGINT").repartition(parts)
    got = {r.row_id: r.pos for r in order.with_positions(df, order.seeded_order(7), "pos", n_ranges=ranges).collect()}
    import hashlib
    want_order = sorted(ids, key=lambda i: (hashlib.md5(f"7:{i}".encode()).hexdigest(), i))
    assert got == {i: p + 1 for p, i in enumerate(want_order)}
