"""Batch generation with a caller-supplied model and the usage log of generations."""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpassage.functions.models import loader_key, worker_model
from finpassage.functions.prompts import DEFAULT_TEMPLATE, get_template

ANSWER_SCHEMA = "row_id BIGINT, prompt STRING, answer STRING, error STRING, duration_ms DOUBLE"


def batch_generate(prompts: DataFrame, loader: Callable[[], Callable[[list[str], int], list[str]]],
                   max_new_tokens: int = 512, batch_size: int = 8) -> DataFrame:
    """(row_id, prompt) to (row_id, prompt, answer, error, duration_ms) with one model per worker.

    ``loader()`` returns ``generate(prompts, max_new_tokens) -> answers``: greedy decoding
    with the prompt and special tokens removed. A failing batch is retried row by row so
    one bad prompt gives one error row.
    """
    size, cap, load, key = batch_size, max_new_tokens, loader, loader_key(loader)

    def run(batches):
        generate = worker_model(key, load)
        for pdf in batches:
            out = []
            for start in range(0, len(pdf), size):
                part = pdf.iloc[start:start + size]
                texts = part["prompt"].fillna("").tolist()
                t0 = time.perf_counter()
                try:
                    answers = list(generate(texts, cap))
                    if len(answers) != len(texts):
                        raise ValueError(f"model returned {len(answers)} answers for {len(texts)} prompts")
                    per = (time.perf_counter() - t0) * 1000 / max(1, len(texts))
                    rows = [(a, None, per) for a in answers]
                except Exception:
                    rows = []
                    for text in texts:
                        t1 = time.perf_counter()
                        try:
                            rows.append((generate([text], cap)[0], None, (time.perf_counter() - t1) * 1000))
                        except Exception as exc:
                            rows.append((None, f"{type(exc).__name__}: {exc}", (time.perf_counter() - t1) * 1000))
                out.append(pd.DataFrame({"row_id": part["row_id"].to_numpy(), "prompt": part["prompt"].to_numpy(),
                                         "answer": [r[0] for r in rows], "error": [r[1] for r in rows],
                                         "duration_ms": [r[2] for r in rows]}))
            if out:
                yield pd.concat(out)

    return prompts.select("row_id", "prompt").mapInPandas(run, ANSWER_SCHEMA)


def usage_records(answers: DataFrame, project: str, model: str, adapter: str, max_new_tokens: int = 512,
                  template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """One usage record per generated answer, with character lengths and model ids.

    ``answers`` holds row_id, prompt, answer, the sample fields (instruction, chat_history,
    question) and optionally duration_ms.
    """
    tpl = get_template(template).text(infer=True).replace("{question}", "{input}")
    duration = F.col("duration_ms").cast("double") if "duration_ms" in answers.columns else F.lit(None).cast("double")
    out = F.coalesce(F.col("answer"), F.lit(""))
    return answers.select(
        "row_id", "prompt", out.alias("output"), F.lit(project).alias("project"), F.lit(tpl).alias("template"),
        F.create_map(F.lit("instruction"), F.col("instruction"), F.lit("chat_history"), F.col("chat_history"),
                     F.lit("question"), F.col("question"), F.lit("answer"), F.lit("")).alias("variables"),
        F.char_length("prompt").cast("int").alias("prompt_chars"), F.char_length(out).cast("int").alias("answer_chars"),
        (F.char_length("prompt") + F.char_length(out)).cast("int").alias("total_chars"),
        F.lit(max_new_tokens).cast("int").alias("max_new_tokens"), F.lit("inference").alias("input_type"),
        F.lit(model).alias("model"), F.lit(adapter).alias("adapter"), duration.alias("duration_ms"))


def append_usage_log(records: DataFrame, path: str, debug: bool = False) -> bool:
    """Append usage records to the log table; nothing is logged in debug mode."""
    if debug:
        return False
    records.write.mode("append").parquet(path)
    return True
