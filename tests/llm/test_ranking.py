"""Ranked search against a plain statement of its scores, on made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from finpassage.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in TERM.findall(text or "")]


def plain_ranks(docs, items, k):
    counts = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    n = sum(1 for _, c in counts if c)
    total = sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    asked = {}
    for item, text in dict.fromkeys(items):
        asked.setdefault(item, []).extend(terms(text))
    rows = []
    for item, wanted in asked.items():
        scores = []
        for doc, c in counts:
            m = 100 - 75 + 75 * sum(c.values()) * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted if c[t])
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, place, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("limits", [{}, {"SHARD_DOCUMENTS": 7, "GROUP_BYTES": 40, "FIRST_STEP": 1, "QUERY_BYTES": 300}])
def test_ranks_equal_the_plain_scores(spark, limits, monkeypatch):
    for name, value in limits.items():
        monkeypatch.setattr(ranking, name, value)
    rng = random.Random(6)
    text = lambda n: "".join(rng.choice(["The", "cat", "Été", "x1", "É", "ÀB", str(int(rng.paretovariate(0.6)) % 500)])
                             + rng.choice([" ", "-", "\n", "\u2028", "_"]) for _ in range(n))
    docs = [(rng.randrange(10**9), text(rng.randrange(60))) for _ in range(200)]
    docs += [(i, docs[0][1]) for i in range(30)] + [(31, None), (32, ""), (33, "- !"), (None, docs[1][1]), docs[5], (34, text(5000))]
    items = [(i, text(rng.randrange(1, 30))) for i in range(12)] + [(20, None), (21, "zzz"), (22, "the the cat"), (22, "x1"), (22, "x1"),
                                                                    (None, "cat"), (23, docs[0][1])]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    queries = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id int, text string, doc_id int")
    got = sorted(map(tuple, ranking.rank(table, queries).collect()), key=str)
    assert got == plain_ranks(docs, items, 10)
    assert ranking.rank(table.limit(0), queries).count() == ranking.rank(table, queries.limit(0)).count() == 0


def test_reading_stops_before_the_end_of_long_lists():
    """One document leads both lists; the rest of them can't reach it and isn't read."""
    n = 100_000
    gains = np.append(10**6, np.arange(n - 1, 0, -1))

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, place):
            if isinstance(place, slice):
                Counted.read += len(range(*place.indices(len(self))))
            return super().__getitem__(place)

    lists = [(np.arange(n), gains.view(Counted)), (np.append(0, np.arange(n - 1, 0, -1)), gains.view(Counted))]
    best, scores = ranking.search_lists(lists, np.arange(n), 1)
    assert (best.tolist(), scores.tolist()) == ([0], [2 * 10**6]) and Counted.read < 1000
