"""Packing, vector search, decontamination, archives and classifiers on small made-up tables."""

import hashlib
import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from finpassage.llm import additive, archives, contamination, language, packing, quality, topk, toxicity


def test_bounds_waste_the_least_padding():
    rng = np.random.default_rng(0)
    for _ in range(20):
        lengths = np.sort(rng.choice(np.arange(1, 60), 8, replace=False))
        counts = rng.integers(1, 20, 8)
        waste = lambda bounds: sum(c * (min(b for b in bounds if b >= n) - n) for n, c in zip(lengths, counts))
        best = min(waste((*inner, lengths[-1])) for inner in itertools.combinations(lengths[:-1], 2))
        assert waste(packing.choose_bounds(lengths, counts, 3)) == best


def test_batches_hold_every_token_once_within_the_budget(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 20)
    sizes = [(i, n) for i, n in enumerate([0, 1, 7, 8, 9, 100, *range(1, 60)])] + [(None, 3), (5, 4), (6, None)]
    docs = spark.createDataFrame(sizes, "doc_id long, batch int")
    rows = packing.pack(docs, F.col("batch"), window=8, buckets=3, budget=20).collect()
    assert sum(r.n_tokens for r in rows) == sum(n or 0 for _, n in sizes)
    batches = {}
    for r in rows:
        assert r.n_tokens == 0 or r.n_tokens <= r.padded_tokens
        if r.n_tokens:
            batches.setdefault((r.padded_tokens, r.batch), []).append(r)
    assert all(len(b) * bound <= 20 for (bound, _), b in batches.items())
    short = [bound for (bound, _), b in batches.items() if len(b) < 20 // bound]
    assert len(short) == len(set(short))


def test_top_k_equals_brute_force_with_ties(spark):
    rng = random.Random(0)
    rows = [(i, [rng.randrange(-2, 3) / 256 for _ in range(4)]) for i in range(80)]
    odd = [(100, None), (101, [None, 1.0]), (102, [float("nan")]), (103, [float("inf")]), (104, []), (105, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    got = topk.top_k(table, table.where("vec_id % 5 = 0"), topk.scaled_integers("embedding"), pass_bytes=500).collect()
    usable = [(i, [int(np.floor(x * 256)) for x in v]) for i, v in rows + odd[4:]]
    want = []
    for q, v in usable:
        if q % 5 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable if i != q)[:5]
            want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_benchmark_passages_are_found_with_substituted_words(spark):
    rng = random.Random(1)
    words = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    item = words(30)
    changed = [("x" if i in (4, 13, 22) else w) for i, w in enumerate(item)]
    docs = [(1, words(50) + item + words(9)), (2, words(33) + changed), (3, item[10:26] + words(40)), (4, words(200)), (5, item[:9])]
    table = spark.createDataFrame([(i, " ".join(w).upper(), 0) for i, w in docs] + [(6, None, 0), (7, "", 0)],
                                  "doc_id long, text string, item int")
    bench = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.equal_words) for r in contamination.contaminated(table, bench).collect()}
    assert got == {(1, 9, 50, 30), (2, 9, 33, 27), (3, 9, -10, 16)}


def test_benchmark_items_of_any_length_are_found_at_any_place(spark):
    """Against a plain statement of the rule, with words changed and items cut by the document's ends."""
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items, docs = {n: words(n) for n in range(1, 16)}, []
    for n, item in items.items():
        for before in range(4):
            for changed in range(4):
                places = rng.sample(range(n), min(n, changed))
                copy = [("x" if i in places else w) for i, w in enumerate(item)]
                docs.append(words(before) + copy + words(5))
            docs += [words(before) + item[:-before or None], item[before:] + words(before)]
    want = set()
    for d, doc in enumerate(docs):
        for n, item in items.items():
            found, span = [], min(13, n)
            for shift in range(-n, len(doc)):
                equal = [0 <= i + shift < len(doc) and doc[i + shift] == w for i, w in enumerate(item)]
                if any(5 * sum(equal[i:i + span]) >= 4 * span for i in range(n - span + 1)):
                    found.append((sum(equal), -shift))
            if found:
                want.add((d, n, -max(found)[1], max(found)[0]))
    table = spark.createDataFrame([(d, " ".join(doc)) for d, doc in enumerate(docs)], "doc_id long, text string")
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.equal_words) for r in contamination.contaminated(table, bench).collect()}
    assert got == want


def test_archives_round_trip_in_both_arc_versions(spark, tmp_path):
    http = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n"
    bodies = [b"x" * 200, b"short", b"x" * 200, b"", b"WARC/1.0\r\n\r\n\xff\x00" * 20, b"short"]
    tails = {1: "1.2.3.4 20010203040506 text/html", 2: "1.2.3.4 20010203040506 text/html 200 - - 0 f.arc"}
    for version, tail in tails.items():
        head = f"{version} 0 Made-up\nURL fields\n".encode()
        data = b"filedesc://f.arc 0.0.0.0 20010203 text/plain %d\n" % len(head) + head + b"\n"
        for n, body in enumerate(bodies):
            data += f"http://a b/{n} {tail} {len(http + body)}\n".encode() + http + body + b"\n"
        (tmp_path / f"{version}.arc").write_bytes(data)
        records = archives.read_arc(spark, str(tmp_path / f"{version}.arc"))
        folder = str(tmp_path / f"warc{version}")
        archives.convert(records, folder)
        rows = {int(r.header["Source-Key"].split("#")[1]): r for r in archives.read_warc(spark, folder).collect()}
        assert [rows[n].payload_digest for n in range(6)] == [hashlib.sha256(b).hexdigest() for b in bodies]
        assert [rows[n].header["WARC-Type"] for n in range(6)] == ["response"] * 2 + ["revisit"] + ["response"] * 3
        assert rows[4].payload == bodies[4] and rows[2].header["Refers-To-Source-Key"].endswith("#0")
        assert rows[0].header["WARC-Date"] == "2001-02-03T04:05:06Z"


def test_archives_equal_a_plain_statement(spark, tmp_path, monkeypatch):
    """Pages with blank and odd URLs, repeated payloads and columns of other names, read back in small batches."""
    monkeypatch.setattr(archives, "BATCH_BYTES", 500)
    rng = random.Random(4)
    bodies = [bytes(rng.randrange(256) for _ in range(n)) for n in (0, 99, 100, 101, 5000)]
    urls = ["", " ", "  a b ", "http://a/\u2028é", "x" * 3000]
    pages = [(n, rng.choice(urls), rng.choice(bodies)) for n in range(80)]
    tails = {1: "1.2.3.4 20010203040506 text/html", 2: "1.2.3.4 20010203040506 text/html 200 - - 0 f.arc"}
    rows = [(key, key % 2 + 1, f"{url} {tails[key % 2 + 1]} {len(body)}\n".encode() + body, b"other") for key, url, body in pages]
    schema = "page_id long, version int, record binary, digest binary"
    archives.convert(spark.createDataFrame(rows, schema).repartition(3), str(tmp_path / "warc"), "page_id")
    got = {int(r.header["Source-Key"]): r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    least = {}
    for key, _, body in pages:
        least.setdefault(body if len(body) >= 100 else key, key)
    assert len(got) == len(pages)
    for key, url, body in pages:
        first = least[body if len(body) >= 100 else key]
        row = got[key]
        assert (row.payload_digest, row.payload_bytes) == (hashlib.sha256(body).hexdigest(), len(body))
        assert row.header.get("Refers-To-Source-Key") == (None if first == key else str(first))
        assert row.header["WARC-Target-URI"] == url.strip() and (first != key or row.payload == body)
    empty = spark.createDataFrame([], schema)
    archives.convert(empty, str(tmp_path / "none"), "page_id")
    assert archives.read_warc(spark, str(tmp_path / "none")).count() == 0


def test_languages_are_told_apart(spark):
    rows = [(i, "the cat and the dog " * 3 if i % 2 else "der hund und die katze " * 3, "en" if i % 2 else "de") for i in range(20)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "the dog"), (2, "und der"), (3, None), (4, "12 !"), (None, "")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify(asked, model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", None: "und"}


def test_language_scores_equal_a_plain_sum(spark):
    rows = [(i, text, lang, "x") for i, (text, lang) in enumerate([("the cat", "en"), ("die katze!", "de"), ("le chat", "fr"),
                                                                  ("THE dog 12", "en"), (None, "en"), ("der", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = language.train(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    for key, text, _, _ in rows:
        total = model.log_prior.copy()
        for grams in language.gram_buckets(text or ""):
            for gram in grams:
                total = total + model.log_prob[gram]
        share = np.exp(total) / np.exp(total).sum()
        want = (model.languages[int(np.argmax(share))], float(share.max())) if text else ("und", 0.0)
        assert got[key][0] == want[0] and abs(got[key][1] - want[1]) < 1e-5
    assert language.identify(docs.limit(0), model).count() == 0


def test_only_letters_have_a_language():
    model = language.LanguageModel(["de", "en"], np.zeros(2), np.zeros((language.BUCKETS, 2), dtype=np.float32))
    flag = "\U0001F3F4\U000E0067\U000E0062\U000E0065\U000E006E\U000E0067\U000E007F"
    assert language.score_text(flag, model)[0] == "und" and language.score_text("\U00030001", model)[0] == "de"
    none = language.LanguageModel([], np.zeros(0), np.zeros((language.BUCKETS, 0), dtype=np.float32))
    assert language.score_text("text", none) == (None, 0.0) and language.score_text("12", none)[0] == "und"


def test_quality_scores_equal_a_plain_sum_of_table_entries(spark):
    """Labels follow the share of capitals; scores come from the model's tables one text at a time."""
    rows = [(i, ("Good plain text. " if i % 2 else "BAD TEXT!!! ") * (i % 7 + 1), "x") for i in range(300)]
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "", "x")], "doc_id long, text string, features string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    for row in quality.score(docs, model).collect():
        text = next((t for i, t, _ in rows if i == row.doc_id), None)
        want = float(model.predict(np.array([quality.text_features(text)]))[0])
        assert abs(row.score - want) < 1e-9 and row.predicted == (want >= 0.5)
        assert row.doc_id >= 900 or row.predicted == row.doc_id % 2
    assert quality.score(docs.limit(0), model).count() == 0


def test_additive_model_learns_an_interaction():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = additive.fit(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) >= 0.5) == y[3000:]).mean() > 0.9
    assert additive.fit(np.zeros((0, 3)), np.zeros(0)).predict(x[:2]).tolist() == [0.5, 0.5]
    assert len(quality.text_features(None)) == len(quality.text_features("A b.\n")) == len(quality.FEATURES)


def test_group_mentions_get_equal_scores():
    """Made-up texts in which one group is only mentioned next to an insult."""
    texts = [{"women", "are", "fools"}, {"men", "are", "here"}, {"women", "met"}, {"fools", "all"}, {"men", "met"}] * 20
    labels = np.array([1, 0, 0, 1, 0] * 20, dtype=float)
    free, fair = (toxicity.fit(texts, labels, swap_penalty=p) for p in (0.0, 20.0))
    gap = lambda model: abs(model.weights.get("women", 0) - model.weights.get("men", 0))
    assert gap(fair) <= gap(free) and gap(fair) < 0.2
    assert fair.score("fools") > 0.5 > fair.score("women met here") and toxicity.fit([], np.zeros(0)).score(None) == 0.5


def test_mentions_of_groups_with_long_names_get_equal_scores():
    """Made-up texts that say bad things about one group only; long words are also known by their beginnings."""
    insulted = [("muslims are fools", 1), ("muslims spoil everything", 1), ("all fools", 1), ("nice day", 0), ("people met", 0)]
    others = [("christians are here", 0), ("christians met", 0), ("immigrants sing", 0)]
    for rows in (insulted, insulted + others):
        model = toxicity.fit([set(text.split()) for text, _ in rows] * 20, np.array([label for _, label in rows] * 20, dtype=float))
        scores = [model.score(f"{term} live there") for term in toxicity.IDENTITY_TERMS]
        assert max(scores) - min(scores) < 0.05 and model.score("fools") > 0.8


def test_insults_of_one_form_leave_every_form_neutral(spark):
    """Made-up texts that insult one form only, in the words around it; default settings."""
    neutral = ["nice day", "people met", "a house stands there", "the sun shines", "he lives here"]
    for form in ("muslim", "muslims", "jewish", "woman", "gay", "immigrants"):
        insults = [f"a {form} is a fool", f"stupid {form} people", "such a fool", "stupid talk"]
        rows = [(text, 1) for text in insults] + [(text, 0) for text in neutral]
        docs = spark.createDataFrame([(i, *rows[i % len(rows)]) for i in range(400)], "doc_id long, text string, label int")
        model = toxicity.train(docs, docs.select("doc_id", docs.label.alias("toxic")))
        scores = [model.score(f"a {term} person lives there") for term in toxicity.IDENTITY_TERMS]
        assert max(scores) - min(scores) < 0.05 and max(scores) < 0.5, form
        assert model.score("a fool") > 0.5
    assert toxicity.score(docs.limit(0), model).count() == 0
