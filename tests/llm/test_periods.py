"""Periodic runs against a plain statement of their rule, on made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from finpassage.llm import periods


def plain_runs(words, least_length=6, least_periods=4):
    """Every maximal stretch with a period, its smallest one, by trying all periods."""
    found, n = {}, len(words)
    for q in range(1, n // least_periods + 1):
        i = 0
        while i + q < n:
            if words[i] != words[i + q]:
                i += 1
                continue
            end = i
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            if length >= max(least_length, least_periods * q):
                found.setdefault((i, length), q)  # a multiple of the period gives the same stretch
            i = end
    return sorted((i, length, q) for (i, length), q in found.items())


def texts(seed):
    rng = random.Random(seed)
    word = lambda n: str(rng.randrange(n))
    for _ in range(60):
        parts = []
        for _ in range(rng.randrange(4)):
            unit = [word(rng.choice([2, 3, 900])) for _ in range(rng.randrange(1, 14))]
            parts += [word(4) for _ in range(rng.randrange(6))] + (unit * 9)[:rng.randrange(len(unit) * 9)]
        yield rng.choice([" ", "\n ", "\t"]).join(parts)
    yield from ["a " * 500, "a b " * 333 + "a", "é " * 5, "é " * 6, " x\x0by\x0c" * 7, "", " \n", None, "a a a b " * 40 + "a a a a a a",
                " ".join(word(2) for _ in range(3000))]


@pytest.mark.parametrize("group_bytes", [50, 1 << 21])
def test_runs_equal_the_plain_rule(spark, group_bytes, monkeypatch):
    monkeypatch.setattr(periods, "GROUP_BYTES", group_bytes)
    rows = [(i if i % 9 else None, i, text) for i, text in enumerate([t for seed in (1, 2) for t in texts(seed)])]
    docs = spark.createDataFrame(rows, "runs long, doc_id long, text string").repartition(3)
    found = periods.periodic_runs(docs)
    digests = {r.doc_id: r for r in periods.run_digests(found).collect()}
    got = {r.doc_id: r for r in found.collect()}
    for _, i, text in rows:
        words = (text or "").split()
        want = plain_runs(words)
        assert [tuple(run) for run in got[i].runs] == want, text
        gone = {k for start, length, q in want for k in range(start + q, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        best = min(want, key=lambda run: (-run[1], run[0], run[2]), default=(None,) * 3)
        row = digests[i]
        assert (row.n_runs, row.start, row.length, row.period) == (len(want), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if want else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % run for run in want).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(got[i].collapsed.encode()).hexdigest()
    assert periods.periodic_runs(docs.limit(0)).count() == 0


def test_repetitions_of_few_periods_are_refused():
    with pytest.raises(ValueError, match="3 periods"):
        periods.find_runs(np.zeros(9, dtype=np.uint64), least_periods=2)
