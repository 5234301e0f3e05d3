"""Supervised fine-tuning data: cleaned prompts, packed training sets, and answers to held-out questions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpassage.functions.prompts import DEFAULT_TEMPLATE
from finpassage.functions.tokens import TOKEN_PATTERN
from finpassage.operators.ordering import head_samples
from finpassage.operators.scoring import ANSWER_SCHEMA, append_usage_log, batch_generate, usage_records
from finpassage.operators.training import TRAINING, clean_samples, qa_samples, render_prompts, sequence_packing
from finpassage.session import cut_lineage
from finpassage.sources.records import read_written_records, write_json_records

PROMPT_COLUMNS = ("row_id", "prompt", "instruction", "chat_history", "question", "answer")

# Rows taken in debug mode.
DEBUG_SAMPLES = 3


def prepare_sft(records: DataFrame, scope: str = TRAINING, template: str = DEFAULT_TEMPLATE,
                max_samples: int | None = None, debug: bool = False) -> DataFrame:
    """The first ``max_samples`` records by row_id as cleaned prompts.

    Training prompts end with the answer and the stop string; every other scope leaves
    the answer out but keeps the stop string.
    """
    if debug:
        max_samples = DEBUG_SAMPLES
    samples = clean_samples(qa_samples(head_samples(records, max_samples), scope))
    return render_prompts(samples, template, infer=scope != TRAINING).select(*PROMPT_COLUMNS)


def write_prompts(prompts: DataFrame, path: str) -> None:
    prompts.write.mode("overwrite").parquet(path)


END_OF_PROMPT = "</s>"


def packed_training_sets(curated: DataFrame, records: DataFrame, out_dir: str, length: int = 1024) -> DataFrame:
    """Training prompts of curated rows as token sequences of equal length: ``split``, ``seq_idx``, ``tokens``.

    ``curated`` names the rows and their split; their texts come from ``records``. Each split is one
    stream of prompts in row order, with an end token after each; a shorter rest is dropped. The
    sequences are written to a folder per split under ``out_dir``, with the numbers of prompts and
    sequences in ``report``.
    """
    spark = curated.sparkSession
    chosen = records.drop("split").join(curated.select("row_id", "split"), "row_id")
    prompts = prepare_sft(chosen).select("row_id", F.regexp_extract_all("prompt", F.lit(TOKEN_PATTERN), 0).alias("ids"))
    prompts = cut_lineage(prompts.join(curated.select("row_id", "split"), "row_id"))
    counts, sets = [], []
    for split in ("train", "test"):
        rows = prompts.where(F.col("split") == split).drop("split")
        path = f"{out_dir}/{split}"
        sequence_packing(rows, END_OF_PROMPT, length).withColumnRenamed("ids", "tokens").write.parquet(path)
        sets.append(spark.read.parquet(path).select(F.lit(split).alias("split"), "seq_idx", "tokens"))
        counts.append((split, rows.count(), sets[-1].count()))
    write_json_records(spark.createDataFrame(counts, "split STRING, prompts BIGINT, sequences BIGINT"), f"{out_dir}/report")
    return sets[0].unionByName(sets[1])


def answer_questions(records: DataFrame, loader, answers_path: str, log_path: str, max_new_tokens: int = 512,
                     project: str = "finance-qa", model: str = "model", adapter: str = "none", debug: bool = False) -> DataFrame:
    """Let a model answer every record's question; returns prompts and answers with lengths and times.

    ``loader`` gives the model as for ``batch_generate``. Answers are written once, as a record
    file, and read back, so that the usage log and the result hold the same measured times. A
    question that the model fails on has a null answer and an error, and no log record. In
    debug mode nothing is logged.
    """
    spark = records.sparkSession
    prompts = cut_lineage(prepare_sft(records, scope="inference"))
    write_json_records(batch_generate(prompts, loader, max_new_tokens), answers_path)
    answers = read_written_records(spark, answers_path, spark.createDataFrame([], ANSWER_SCHEMA).schema)
    answered = answers.where(F.col("error").isNull()).join(prompts.drop("prompt", "answer"), "row_id")
    append_usage_log(usage_records(answered, project, model, adapter, max_new_tokens), log_path, debug)
    sizes = [F.coalesce(F.char_length(c), F.lit(0)).cast("int") for c in ("prompt", "answer")]
    return answers.select("row_id", "prompt", "answer", "error", sizes[0].alias("prompt_chars"), sizes[1].alias("answer_chars"),
                          (sizes[0] + sizes[1]).alias("total_chars"), F.when(F.col("error").isNull(), F.col("duration_ms")).alias("duration_ms"))
