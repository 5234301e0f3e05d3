"""Vector table writes, record files, split datasets and the live index."""

import os

import pytest
from pyspark.sql import functions as F
from finpassage.schemas import QA_RECORD_WITH_SPLIT
from finpassage.sources import records as rec
from finpassage.sources.tables import read_table, table_path

KEY_COLUMNS = ["chunk_id", "doc_id", "article_id", "updated_at", "field_idx", "chunk_idx", "text"]


def _rows(df, cols=KEY_COLUMNS):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _land_frames(spark, tables, root, parts):
    frames = spark.read.parquet(table_path(tables, "news_frames"))
    mid = frames.agg(F.percentile_approx("frame_id", 0.5)).first()[0]
    if parts == "all":
        frames.repartitionByRange(6, "frame_id").write.parquet(f"{root}/p=0")
    elif parts == "first":
        frames.where(F.col("frame_id") <= mid).repartitionByRange(3, "frame_id").write.parquet(f"{root}/p=1")
    else:
        frames.where(F.col("frame_id") > mid).repartitionByRange(3, "frame_id").write.parquet(f"{root}/p=2")
        frames.where(F.col("frame_id") % 4 == 0).coalesce(1).write.parquet(f"{root}/p=3")


def test_json_records_round_trip(spark, tables, tmp_out):
    qa = read_table(spark, tables, "qa_records")
    path = os.path.join(tmp_out, "records")
    assert rec.write_json_records(qa, path)
    back = rec.read_written_records(spark, path, QA_RECORD_WITH_SPLIT)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, qa.collect()))
    assert not rec.write_json_records(qa.limit(0), path)
    assert rec.read_written_records(spark, path, QA_RECORD_WITH_SPLIT).count() == qa.count()


def test_record_files_of_both_layouts(spark, tmp_out):
    root = os.path.join(tmp_out, "files")
    os.makedirs(root)
    # Made-up records for the test, with a tab, a newline and a no-break space.
    with open(os.path.join(root, "a.json"), "w", encoding="utf-8") as f:
        f.write('[\n  {"row_id": 1, "input": "q\\tx", "output": "a\\nb", "extra": 5},\n  {"row_id": 2, "input": ""}\n]')
    with open(os.path.join(root, "b.jsonl"), "w", encoding="utf-8") as f:
        f.write('{"row_id": 3, "instruction": "é ", "output": null}\n')
    got = sorted(map(tuple, rec.read_json_records(spark, root).collect()))
    assert got == [(1, None, "q\tx", "a\nb", None), (2, None, "", None, None), (3, "é ", None, None, None)]


def test_publish_and_read_split(spark, tables, tmp_out):
    qa = read_table(spark, tables, "qa_records")
    root = os.path.join(tmp_out, "ds")
    rec.publish_dataset(qa, root)
    rec.publish_dataset(qa, root)
    train = rec.read_split(spark, root, "train").select(*qa.columns)
    assert sorted(map(tuple, train.collect())) == sorted(map(tuple, qa.where("split = 'train'").collect()))
    assert rec.read_split(spark, root, "Train").count() == 0


def test_sentiment_files_skip_broken_file(spark, tmp_out):
    root = os.path.join(tmp_out, "feed")
    os.makedirs(root)
    with open(os.path.join(root, "a.json"), "w") as f:
        f.write('[{"item_id": 1, "ticker": "X", "title": "t", "content": "c", "date": "2024-03-01", '
                '"sentiment": {"polarity": -0.0}}, {"item_id": 2, "ticker": "X", "sentiment": null}]')
    with open(os.path.join(root, "b.json"), "w") as f:
        f.write('[{"item_id": 3, "ticker": "Y", "title": "cut')
    from finpassage.sources.news import read_sentiment_files
    got = sorted((r.item_id, r.polarity) for r in read_sentiment_files(spark, root).collect())
    assert got == [(1, 0.0), (2, None)]


def test_live_index_reads_a_frame_table_stored_as_a_folder(spark, small_tables, tmp_out):
    from finpassage import jobs

    folder_tables = os.path.join(tmp_out, "tables")
    frames = read_table(spark, small_tables, "news_frames")
    frames.repartition(3).write.parquet(table_path(folder_tables, "news_frames"))
    from_file = _rows(jobs.stream_index(spark, small_tables))
    from_folder = _rows(jobs.stream_index(spark, folder_tables))
    assert len(from_file) > 0
    assert from_folder == from_file
