"""Record files and split datasets.

Record files come in two layouts: files that hold one JSON array (read whole, since such a file
cannot be split) and JSON Lines (split across tasks). ``*.jsonl`` files are JSON Lines; ``*.json``
files can be either, which their content tells.
"""

from __future__ import annotations

import functools

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from finpassage.schemas import QA_RECORD


def _read_or_none(reader, path):
    try:
        return reader.json(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def read_json_records(spark: SparkSession, path: str, schema: StructType = QA_RECORD) -> DataFrame:
    """Records of all ``*.json`` and ``*.jsonl`` files under ``path``."""
    named = spark.read.option("pathGlobFilter", "*.json").option("recursiveFileLookup", True)
    # In JSON Lines every line is an object; an array or an object over several lines has others.
    line = F.trim("value")
    whole = (named.text(path).where(line != "").groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.bool_and(line.startswith("{") & line.endswith("}")).alias("lines")).collect())
    files = {kind: [row.file for row in whole if row.lines == kind] for kind in (True, False)}
    arrays = spark.read.schema(schema).option("multiLine", True).json(files[False]) if files[False] else None
    objects = spark.read.schema(schema).json(files[True]) if files[True] else None
    lines = _read_or_none(spark.read.schema(schema).option("pathGlobFilter", "*.jsonl")
                          .option("recursiveFileLookup", True), path)
    parts = [p for p in (arrays, objects, lines) if p is not None]
    return functools.reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def write_json_records(df: DataFrame, path: str) -> bool:
    """Write records as JSON Lines, replacing the folder and keeping nulls.

    Empty input writes nothing and leaves the folder as it was; returns whether it wrote.
    """
    if df.isEmpty():
        return False
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return True


def read_written_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a folder written by ``write_json_records``; without a folder there are no records."""
    found = _read_or_none(spark.read.schema(schema), path)
    return spark.createDataFrame([], schema) if found is None else found


def publish_dataset(df: DataFrame, root: str, split_col: str = "split") -> None:
    """Write a dataset with one folder per split, replacing the previous version."""
    df.write.mode("overwrite").partitionBy(split_col).parquet(root)


def read_split(spark: SparkSession, root: str, split: str = "train", schema: StructType | None = None,
               split_col: str = "split") -> DataFrame:
    """One named split of a published dataset; only that split's folder is scanned."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(root).where(F.col(split_col) == F.lit(split))
