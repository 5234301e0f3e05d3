"""Q&A curation: keyword filter, token cap, near-dedup, longest k, seeded split.

Token counts are computed once and checkpointed, since the profile, the cap and the
top-k all reuse them; the dedup input is checkpointed for the same reason.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpassage.functions.tokens import DEFAULT_TOKENIZER
from finpassage.operators.filters import DEFAULT_KEYWORDS, keyword_filter
from finpassage.operators.neighbors import approx_near_dedup, near_dedup
from finpassage.operators.ordering import top_k_by_tokens, train_test_split
from finpassage.operators.profile import PROFILE_FIELDS, leading_terms, stack_text_columns, token_budget_filter, \
    token_counts, token_stats
from finpassage.session import cut_lineage
from finpassage.sources.records import write_json_records

STAGES = ("keyword", "token_budget", "near_dedup", "top_k", "train", "test")
CURATED_COLUMNS = ("row_id", "instruction", "input", "output", "total_tokens", "split")


@dataclass
class CurationResult:
    counted: DataFrame
    filtered: DataFrame
    capped: DataFrame
    deduped: DataFrame
    top: DataFrame
    curated: DataFrame


def curate_qa(records: DataFrame, vectors: DataFrame, keywords=DEFAULT_KEYWORDS, limit: int = 512,
              threshold: float = 0.95, k: int = 2500, test_share: float = 0.2, seed: int = 42,
              tokenizer=DEFAULT_TOKENIZER, approximate_dedup: bool = False) -> CurationResult:
    """Run the curation steps in order and keep every stage for the reports.

    The exact near-duplicate search skips all cells that the threshold rules out, which are few
    at low thresholds; ``approximate_dedup`` switches to the cell-based search for large corpora, whose
    neighbour recall is logged.
    """
    base = records.select("row_id", "instruction", "input", "output")
    counted = cut_lineage(token_counts(base, tokenizer))
    filtered = keyword_filter(counted, keywords)
    capped = cut_lineage(token_budget_filter(filtered, limit))
    if approximate_dedup:
        deduped = cut_lineage(approx_near_dedup(capped, vectors, threshold)[0])
    else:
        deduped = cut_lineage(near_dedup(capped, vectors, threshold))
    top = top_k_by_tokens(deduped, k).drop("rank")
    curated = cut_lineage(train_test_split(top, test_share, seed)).select(*CURATED_COLUMNS)
    return CurationResult(counted, filtered, capped, deduped, top, curated)


def stage_counts(result: CurationResult) -> DataFrame:
    """Rows in, kept and removed per stage, from one aggregate per stage table."""
    spark = result.curated.sparkSession
    n_raw = result.counted.count()
    n_kw = result.filtered.count()
    n_cap = result.capped.count()
    n_dedup = result.deduped.count()
    splits = dict(result.curated.groupBy("split").count().collect())
    n_top = sum(splits.values())
    rows = [("keyword", n_raw, n_kw), ("token_budget", n_kw, n_cap), ("near_dedup", n_cap, n_dedup),
            ("top_k", n_dedup, n_top), ("train", n_top, splits.get("train", 0)), ("test", n_top, splits.get("test", 0))]
    return spark.createDataFrame([(s, i, o, i - o) for s, i, o in rows],
                                 "stage STRING, rows_in BIGINT, rows_kept BIGINT, rows_removed BIGINT")


def curation_report(result: CurationResult) -> DataFrame:
    """Token statistics of the raw, filtered and final sets, per field."""
    final = result.curated.select("row_id").join(result.counted, "row_id")
    stages = (result.counted.withColumn("stage", F.lit("raw"))
              .unionByName(result.filtered.withColumn("stage", F.lit("filtered")))
              .unionByName(final.withColumn("stage", F.lit("final"))))
    # A stage without rows has null statistics instead of no row.
    frame = result.curated.sparkSession.createDataFrame(
        [(s, f) for s in ("raw", "filtered", "final") for f in PROFILE_FIELDS], "stage STRING, field STRING")
    stats = frame.join(token_stats(stages, group_cols=("stage",)), ["stage", "field"], "left")
    return stats.withColumn("rows", F.coalesce("rows", F.lit(0))).select(
        "stage", "field", "rows", "mean", "min", "max", "p25", "p50", "p75")


def curation_terms(result: CurationResult, n: int = 200) -> DataFrame:
    """Leading words and word pairs of the questions and answers: raw, filtered and final."""
    final = result.counted.join(result.curated.select("row_id"), "row_id", "left_semi")
    stages = [stack_text_columns(records).withColumn("stage", F.lit(stage))
              for stage, records in (("raw", result.counted), ("filtered", result.filtered), ("final", final))]
    return leading_terms(functools.reduce(DataFrame.unionByName, stages), n)


def write_splits(curated: DataFrame, out_dir: str) -> None:
    """Write the train and test sets as record files under ``out_dir``/train and /test."""
    for split in ("train", "test"):
        write_json_records(curated.where(F.col("split") == split), f"{out_dir.rstrip('/')}/{split}")


def write_curated(result: CurationResult, out_dir: str) -> None:
    """Write the train and test sets, with stage counts and token profiles beside them."""
    write_splits(result.curated, out_dir)
    write_json_records(stage_counts(result), f"{out_dir.rstrip('/')}/stage_counts")
    write_json_records(curation_report(result), f"{out_dir.rstrip('/')}/token_profiles")
