"""Caller-supplied models: embedding, generation and the usage log, with stand-in models."""

import os
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from finpassage.operators.scoring import append_usage_log, batch_generate, usage_records


def _letter_model():
    """A stand-in encoder: counts of 'a', 'e' and spaces plus the length; 'FAIL' raises."""

    def encode(texts):
        if any("FAIL" in t for t in texts):
            raise ValueError("cannot encode")
        return np.asarray([[t.count("a"), t.count("e"), t.count(" "), len(t)] for t in texts], dtype=np.float32)

    return encode


def _wide_model():
    def encode(texts):
        return np.ones((len(texts), 5), dtype=np.float32)

    return encode


def _echo_loader():
    def generate(prompts, max_new_tokens):
        if any("boom" in p for p in prompts):
            raise RuntimeError("generation failed")
        return [" ".join(p.split()[:max_new_tokens]) for p in prompts]

    return generate


def test_batch_generate_keeps_rows_aligned(spark):
    prompts = [(i, f"prompt {i} " + ("boom" if i == 7 else "word " * i)) for i in range(20)]
    df = spark.createDataFrame(prompts, "row_id BIGINT, prompt STRING").repartition(3)
    got = {r.row_id: r for r in batch_generate(df, _echo_loader, max_new_tokens=3, batch_size=4).collect()}
    assert set(got) == set(range(20))
    for i, p in prompts:
        if i == 7:
            assert got[i].answer is None and "generation failed" in got[i].error
        else:
            assert got[i].answer == " ".join(p.split()[:3]) and got[i].error is None
        assert got[i].prompt == p


def test_usage_log_appends_and_skips_in_debug(spark, tmp_out):
    answers = spark.createDataFrame(
        [(1, "<<SYS>>s<</SYS>><s>[INST]q[/INST]</s>", "ans", "s", "", "q", 12.5)],
        "row_id BIGINT, prompt STRING, answer STRING, instruction STRING, chat_history STRING, question STRING, "
        "duration_ms DOUBLE")
    records = usage_records(answers, project="p", model="m", adapter="a")
    path = os.path.join(tmp_out, "log")
    assert append_usage_log(records, path, debug=True) is False
    assert not os.path.exists(path)
    assert append_usage_log(records, path) is True
    assert append_usage_log(records, path) is True
    rows = spark.read.parquet(path).collect()
    assert len(rows) == 2
    r = rows[0]
    assert (r.prompt_chars, r.answer_chars, r.total_chars) == (len(r.prompt), 3, len(r.prompt) + 3)
    assert r.template == "<<SYS>>{instruction}<</SYS>>{chat_history}<s>[INST]{input}[/INST]</s>"
    assert r.variables == {"instruction": "s", "chat_history": "", "question": "q", "answer": ""}
    assert r.input_type == "inference" and r.max_new_tokens == 512
    assert spark.read.parquet(path).where(F.col("duration_ms") == 12.5).count() == 2
