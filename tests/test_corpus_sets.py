"""Curation terms, packed sets, answers and paged history against plain statements of each."""

import json
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from finpassage import jobs
from finpassage.operators.profile import leading_terms
from finpassage.plans import sft
from finpassage.sources import news
from finpassage.sources.tables import read_table


def plain_terms(texts, n=200):
    """Words and associated pairs of one stage, counted one text at a time."""
    lists = []
    for text in texts:
        words = [re.sub("'s$", "", w.lower()) for w in re.findall(r"\w[\w']*", (text or "").replace(".", "").replace(",", ""))]
        lists.append([w for w in words if w and not re.fullmatch(r"\d+", w)])
    known = {w for words in lists for w in words}
    one = lambda w: w[:-1] if w.endswith("s") and not w.endswith("ss") and w[:-1] in known else w
    lists = [[one(w) for w in words] for words in lists]
    single = Counter(w for words in lists for w in words)
    pairs = Counter((a, b) for words in lists for a, b in zip(words, words[1:]) if a != b)
    total, linked = sum(single.values()), {}
    for (a, b), c12 in pairs.items():
        c1, c2 = single[a], single[b]
        cells = [(c12, c1 * c2), (c1 - c12, c1 * (total - c2)), (c2 - c12, (total - c1) * c2), (total - c1 - c2 + c12, (total - c1) * (total - c2))]
        if sum(2 * o * math.log(o * total / e) for o, e in cells if o) > 30:
            linked[f"{a} {b}"] = c12
    rows = []
    for kind, counts in (("word", single), ("pair", linked)):
        best = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:n]
        rows += [(kind, term, count, count / best[0][1]) for term, count in best]
    return rows


def test_leading_terms_equal_a_plain_count(spark, tables):
    qa = read_table(spark, tables, "qa_records").select("row_id", "input", "output").collect()
    stages = {"all": qa, "some": qa[:60], "few": qa[:2]}
    rows = [(stage, text) for stage, records in stages.items() for r in records for text in (r.input, r.output)]
    rows += [("odd", text) for text in ("a as ass", "Cat's cats, cat. 12 'x' _s s", None, "", "12", "one")]
    got = leading_terms(spark.createDataFrame(rows, "stage string, text string")).collect()
    want = [(stage, *row) for stage in (*stages, "odd") for row in plain_terms([text for s, text in rows if s == stage])]
    assert sorted(map(tuple, got)) == sorted(want) and any(r.kind == "pair" for r in got)


def test_curation_terms_cover_all_stages(spark, small_tables):
    got = jobs.curation_terms(spark, small_tables)
    raw = [(r.kind, r.term, r["count"], r.weight) for r in got.where("stage = 'raw'").collect()]
    qa = read_table(spark, small_tables, "qa_records").collect()
    assert sorted(raw) == sorted(plain_terms([text for r in qa for text in (r.input, r.output)]))
    assert {r.stage for r in got.select("stage").distinct().collect()} == {"raw", "filtered", "final"}


def test_packed_sets_hold_every_prompt_in_order(spark, tables, tmp_path):
    records = read_table(spark, tables, "qa_records")
    curated = records.where("row_id % 3 > 0").select("row_id", F.expr("if(row_id % 5 = 0, 'test', 'train')").alias("split"))
    got = sft.packed_training_sets(curated, records, str(tmp_path / "sets"), length=100).collect()
    prompts = {r.row_id: re.findall(r"[^\W_]+|[^\w\s]|_", r.prompt) for r in sft.prepare_sft(records).collect()}
    for split in ("train", "test"):
        stream = [t for key in sorted(r.row_id for r in curated.collect() if r.split == split) for t in (*prompts[key], "</s>")]
        rows = sorted((r.seq_idx, r.tokens) for r in got if r.split == split)
        assert rows == [(i, stream[100 * i:100 * i + 100]) for i in range(len(stream) // 100)]
        report = spark.read.json(str(tmp_path / "sets" / "report")).where(F.col("split") == split).first()
        assert report.sequences == len(rows) > 0
    assert spark.read.parquet(str(tmp_path / "sets" / "test")).count() == len(rows)


def test_answers_are_logged_with_their_measured_time(spark, tmp_path):
    # Made-up questions; the model stands in for a real one and fails on one of them.
    rows = [(i, "", f"question {i}" if i != 3 else "fail", "kept out", None) for i in range(20)]
    records = spark.createDataFrame(rows, "row_id long, instruction string, input string, output string, chat_history string")

    def load():
        def generate(prompts, max_new_tokens):
            if any("fail" in prompt for prompt in prompts):
                raise ValueError("made-up failure")
            return [prompt[::-1][:max_new_tokens] for prompt in prompts]
        return generate

    log = str(tmp_path / "log")
    got = {r.row_id: r for r in sft.answer_questions(records, load, str(tmp_path / "a"), log, 30).collect()}
    assert len(got) == 20 and got[3].answer is None and "made-up failure" in got[3].error and got[3].duration_ms is None
    logged = {r.row_id: r for r in spark.read.parquet(log).collect()}
    assert logged.keys() == got.keys() - {3}
    for key, row in logged.items():
        assert got[key].answer == got[key].prompt[::-1][:30] == row.output and "kept out" not in row.prompt
        assert row.duration_ms == got[key].duration_ms > 0 and got[key].total_chars == len(got[key].prompt) + 30
    sft.answer_questions(records, load, str(tmp_path / "b"), str(tmp_path / "no-log"), 30, debug=True)
    assert not (tmp_path / "no-log").exists()


def _page(token, ids, after):
    return json.dumps({"page_token": token, "next_page_token": after,
                       "news": [{"id": i, "headline": "h", "created_at": "2024-03-01T00:00:00.123456Z", "symbols": []} for i in ids]})


def test_pages_are_followed_to_the_end_of_each_slice(spark, tmp_path):
    """Made-up pages: a long chain, one that ends without articles, one that runs in a circle, and one that nobody asks for."""
    lines = [_page(f"a{i}", [i, i], f"a{i + 1}" if i < 36 else None) for i in range(37)]
    lines += [_page("b0", [100], "b1"), _page("b1", [], "b0"), _page("c0", [200], "c1"), _page("c1", [201], "c0"), _page("x", [300], None)]
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "1.json").write_text("\n".join(lines))
    starts = spark.createDataFrame([(0, "a0"), (1, "b0"), (2, "c0")], "slice int, page_token string")
    read = lambda: news.load_history_pages(news.read_history_pages(spark, str(tmp_path / "pages")), starts, str(tmp_path / "report"))
    rows = read().collect()
    assert sorted((r.slice, r.id) for r in rows) == [(0, i) for i in range(37) for _ in range(2)] + [(1, 100), (2, 200), (2, 201)]
    assert {r.created_at.microsecond for r in rows} == {123456} and rows[0].symbols == [] and rows[0].url is None
    assert sorted(map(tuple, spark.read.json(str(tmp_path / "report")).select("slice", "pages", "articles").collect())) == [(0, 37, 74), (1, 2, 1), (2, 2, 2)]
    (tmp_path / "pages" / "2.json").write_text(_page("b0", [1], None))
    with pytest.raises(news.UnreadableHistoryError, match="more than once.*b0"):
        read()
    (tmp_path / "pages" / "2.json").write_text("")
    (tmp_path / "pages" / "1.json").write_text("\n".join(lines[:20] + lines[21:]))
    with pytest.raises(news.UnreadableHistoryError, match="missing.*a20 of slice 0"):
        read()
    (tmp_path / "pages" / "2.json").write_text(lines[20][:50])
    with pytest.raises(Exception, match="2.json|MALFORMED|FAILFAST"):
        read()
