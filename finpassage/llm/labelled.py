"""Held-out folds and bounded training samples shared by the trained classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """True for ids whose CRC-32, taken of the id as text, leaves ``fold``; a null id is in no fold."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def training_sample(labels: DataFrame, label_col: str, folds: int, fold: int, rows: int,
                    id_col: str = "doc_id") -> DataFrame:
    """Up to ``rows`` labelled ids outside the held-out fold, as ``id`` and ``label``.

    Ids are taken in the order of their hash, so the sample is the same on every run and free
    of any order in the table. Labels other than 0 and 1 are left out; an id with several
    labels keeps each.
    """
    return (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1) & ~in_fold(id_col, folds, fold))
            .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
            .orderBy(F.xxhash64("id"), "id", "label").limit(rows))
