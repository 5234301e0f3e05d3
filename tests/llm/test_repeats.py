"""Passage and substring removal against plain statements of their rules."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from finpassage.llm import passages, repeats, substrings
from finpassage.llm.hashing import BYTE_VALUES


def plain_substrings(rows, length):
    """Remove each byte in a string that also starts in a document with a smaller id."""
    data = [((t or "").encode(), i) for i, t in rows]
    least = {}
    for text, i in data:
        for at in range(len(text) - length + 1):
            if i is not None:
                s = text[at:at + length]
                least[s] = min(least.get(s, i), i)
    out = []
    for text, i in data:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if i is not None and least[text[at:at + length]] < i:
                gone[at:at + length] = [True] * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def plain_passages(rows, length):
    """Remove each word in a window whose words also start anywhere else."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    seen = Counter(tuple(w[k:k + length]) for i, w in split if i is not None for k in range(len(w) - length + 1))
    out = []
    for i, w in split:
        gone = [False] * len(w)
        for k in range(len(w) - length + 1):
            if i is not None and seen[tuple(w[k:k + length])] > 1:
                gone[k:k + length] = [True] * length
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        out.append((i, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_documents(seed):
    """Random texts that share passages of all lengths, with the odd rows a table can hold."""
    rng = random.Random(seed)
    words = lambda n: [rng.choice(["a", "é", "the", "of", "lorem", "ipsum!", "x y", str(rng.randrange(300))])
                       for _ in range(n)]
    common = [words(n) for n in (20, 34, 35, 36, 60, 150)]
    rows = []
    for i in range(60):
        parts = [words(rng.randrange(40))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(common)
            cut = rng.randrange(len(passage) // 2)
            parts += [passage[cut:] if rng.random() < 0.5 else passage, words(rng.randrange(30))]
        rows.append((rng.randrange(10**6) - 1000, rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p)))
    rows += [(7, "la " * 300), (8, "a" * 400), (9, None), (10, ""), (11, " \n"), (None, rows[0][1]), rows[1], (12, rows[2][1])]
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_substrings_equal_the_plain_rule(spark, seed, monkeypatch):
    monkeypatch.setattr(substrings, "ARRAY_BYTES", 3000)
    rows = made_up_documents(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, shared string").repartition(3)
    got = substrings.remove_repeats(docs).drop("kept_text").collect()
    assert sorted(map(tuple, got), key=str) == plain_substrings(rows, 50)


@pytest.mark.parametrize("block", [100, 100_000])
def test_an_earlier_copy_in_another_block_counts(spark, block, monkeypatch):
    """Of the later documents, one holds a passage twice and two hold it cut short in different ways."""
    monkeypatch.setattr(repeats, "BLOCK", block)
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    later, earlier = [], []
    for n in range(0, 400, 10):
        passage = letters(150)
        later += [(n + 7, passage + letters(9) + passage), (n + 5, passage[:120] + letters(9)), (n + 9, passage[:123] + letters(9))]
        earlier.append((n + 3, passage))
    schema = "doc_id long, text string"
    # Blocks don't cross partitions.
    docs = spark.createDataFrame(later, schema).union(spark.createDataFrame(earlier, schema))
    got = substrings.remove_repeats(docs).drop("kept_text").collect()
    assert sorted(map(tuple, got), key=str) == plain_substrings(later + earlier, 50)


@pytest.mark.parametrize("seed", [1, 2])
def test_passages_equal_the_plain_rule(spark, seed):
    rows = made_up_documents(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, open string").repartition(3)
    got = passages.remove_repeats(docs).drop("kept_text").collect()
    assert sorted(map(tuple, got), key=str) == plain_passages(rows, 35)


@pytest.mark.parametrize("phrase", ["in the United States of America", "on the other hand, it should be noted that"])
def test_texts_around_one_common_phrase_stay_whole(phrase):
    """Many different segments of one anchor have different keys, all of whose bits count."""
    rng = np.random.default_rng(5)
    letters = rng.integers(97, 123, (300_000, 60), dtype=np.uint8)
    values = BYTE_VALUES
    keys = []
    for side in np.array_split(letters, 30):
        # Each row: 30 letters, the phrase, 30 letters; its segments are hashed in one go.
        middle = np.broadcast_to(np.frombuffer(phrase.encode(), np.uint8), (len(side), len(phrase)))
        text = np.hstack((side[:, :30], middle, side[:, 30:])).ravel()
        found = [segment.key for segment, _, _ in repeats.segments(values[text], 50, substrings.GRAM)]
        keys.append(np.concatenate(found))
    keys = np.concatenate(keys)
    assert len(np.unique(keys)) == len(keys)
    assert len(np.unique(keys & np.uint64(0xFFFFFFFF))) < len(keys)  # 32 bits wouldn't do


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.remove_repeats(docs).count() == 0
    assert passages.remove_repeats(docs).count() == 0
