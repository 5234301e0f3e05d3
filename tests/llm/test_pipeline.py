"""The document pipeline on small tables; all texts are made up for the test."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijklmnop"), 6)) for _ in range(n))


def _land(spark, folder, docs, items):
    rows = [(i, text, "en", "web", len(text or "")) for i, text in docs]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.fixture
def stages(spark):
    """Ids and texts after every stage but the last, and the rows of the last."""
    def run(folder):
        docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
        for name, stage in corpus_pipeline.STAGES:
            before = docs.columns
            docs = stage(spark, docs, folder)
            kept[name] = docs.collect()
            assert name == "packing" or docs.columns == before
        return kept
    return run


def test_every_stage_drops_what_it_should_and_nothing_else(spark, tmp_path, stages):
    question, shared = _words(100, 30), _words(101, 12)
    docs = [(i, _words(i, 60)) for i in range(10)]
    docs += [(20, None), (21, ""), (22, "12 34 !"), (23, docs[3][1]), (24, docs[4][1] + " more"),
             (25, _words(25, 40) + " " + question), (26, _words(26, 60) + " " + shared),
             (27, _words(27, 60) + " " + shared), (5, None)]
    _land(spark, str(tmp_path), docs, [(1, question), (2, None)])
    kept = stages(str(tmp_path))
    ids = {name: sorted(r.doc_id for r in rows) for name, rows in kept.items()}
    clean = [*range(10), 26, 27]
    assert ids["language"] == sorted([*clean, 23, 24, 25])
    assert ids["near_duplicates"] == ids["repeated_text"] == sorted([*clean, 25])
    texts = {r.doc_id: r.text for r in kept["repeated_text"]}
    assert shared in texts[26] and shared not in texts[27]
    assert ids["benchmarks"] == clean and ids["packing"] == clean


def test_documents_without_any_language_label_stay(spark, tmp_path, stages):
    docs = [(i, _words(i, 60), None, "web", 1) for i in range(5)] + [(9, "12 !", None, "web", 1)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = stages(str(tmp_path))
    assert sorted(r.doc_id for r in kept["language"]) == sorted(r.doc_id for r in kept["packing"]) == list(range(5))


def test_empty_tables_pass_through(spark, tmp_path, stages):
    _land(spark, str(tmp_path), [], [])
    assert not any(stages(str(tmp_path)).values())
