"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from finpassage.llm import near_duplicates
from finpassage.llm.components import components


def plain_groups(rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()

    sets = [(i, shingles(t)) for i, t in rows]
    group = {i: i for i, _ in rows}
    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return sorted((i, len(s), group[i], group[i] == i) for i, s in sets)


@pytest.mark.parametrize("seed,part", [(1, 4_000_000), (2, 500)])
def test_groups_equal_a_comparison_of_all_pairs(spark, seed, part, monkeypatch):
    """Made-up texts and edited copies of them, whose similarities lie on both sides of 0.8."""
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", part)
    rng, rows = random.Random(seed), []
    for _ in range(12):
        base = [str(rng.randrange(500)) + "Word" for _ in range(rng.choice([3, 12, 60, 200]))]
        for _ in range(rng.choice([1, 5, 15])):
            words = [str(rng.random()) if rng.random() < rng.choice([0, 0.03, 0.06, 0.12]) else w for w in base]
            rows.append(" ".join(words) if rng.random() < 0.8 else "\n".join(words).upper())
    rows += [None, "", " \t", "one", "ONE", "é É", "É é", "la " * 5000]
    rows = list(enumerate(rows, start=-5))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kept int").repartition(3)
    assert sorted(map(tuple, near_duplicates.near_duplicates(docs, size=2).collect())) == plain_groups(rows)


def test_rows_without_an_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (5, "a b c")], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates.near_duplicates(docs, size=2).collect()), key=str)
    assert got == sorted([(None, 2, None, True), (3, 2, 3, True), (3, 2, 3, True), (5, 2, 3, False)], key=str)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(0)
    for _ in range(200):
        one = rng.integers(0, 1 << 16, near_duplicates.CHUNKS * near_duplicates.CHUNK).astype(np.uint64)
        other = one.copy()
        other[rng.choice(len(one), 2 * near_duplicates.CHUNKS - 1, replace=False)] ^= np.uint64(1)
        assert np.isin(near_duplicates.index_keys(one), near_duplicates.index_keys(other)).any()


def test_components_of_a_long_path(spark):
    path = spark.range(200).selectExpr("id * 7 % 200 as a", "(id + 1) * 7 % 200 as b").where("a <> 0 and b <> 0")
    assert {r.component for r in components(path).collect()} == {1}
