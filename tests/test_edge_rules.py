"""Rules at the edges: boundaries, empty inputs, nulls and file layouts."""

import datetime as dt
import math

import pytest
from pyspark import cloudpickle
from pyspark.sql.types import LongType, StringType, StructField, StructType

from finpassage.functions import models
from finpassage.functions.text import html_to_text
from finpassage.operators.articles import slice_of, slice_table, symbol_subscription
from finpassage.operators import articles
from finpassage.operators.profile import perplexity, token_stats
from finpassage.sources.records import read_json_records, read_written_records, write_json_records

SCHEMA = StructType([StructField("row_id", LongType()), StructField("input", StringType())])


def test_slices_change_exactly_at_their_boundaries(spark):
    lo, hi, n = "2024-03-01", "2024-04-01", 7
    table = [(r.slice, r.start, r.end) for r in slice_table(spark, lo, hi, n).collect()]
    tick = dt.timedelta(microseconds=1)
    times = [(start, number) for number, start, _ in table] + [(end - tick, number) for number, _, end in table]
    got = spark.createDataFrame(times, "ts timestamp, want int").select("want", slice_of("ts", lo, hi, n).alias("got"))
    assert all(r.want == r.got for r in got.collect())


def test_a_star_in_a_table_subscribes_to_everything_at_any_size(spark, monkeypatch):
    rows = spark.createDataFrame([(1, ["A"]), (2, None)], "id int, symbols array<string>")
    wanted = spark.createDataFrame([("*",), ("B",), ("C",)], "symbol string")
    for bound in (1, 100):
        monkeypatch.setattr(articles, "MAX_INLINE_SYMBOLS", bound)
        assert symbol_subscription(rows, wanted).count() == 2


def test_null_losses_count_nowhere(spark):
    row = perplexity(spark.createDataFrame([([1.0, None, 1.0],), ([3.0],)], "nll array<double>")).first()
    assert row.n_tokens == 3 and math.isclose(row.perplexity, math.exp(5 / 3))


def test_no_rows_give_null_statistics(spark):
    counted = spark.createDataFrame([], "input_tokens long, output_tokens long, total_tokens long")
    got = token_stats(counted).collect()
    assert {r.field for r in got} == {"input", "output", "total"}
    assert all(r.rows == 0 and r.mean is None and r.p50 is None for r in got)


def test_records_load_from_every_layout(spark, tmp_path):
    written = spark.createDataFrame([(i, f"text {{{i}}}") for i in range(40)], SCHEMA)
    write_json_records(written.coalesce(1), str(tmp_path / "lines"))
    (tmp_path / "array.json").write_text('[\n{"row_id": 100, "input": "a"},\n{"row_id": 101}\n]')
    (tmp_path / "more.jsonl").write_text('{"row_id": 200}\n')
    ids = sorted(r.row_id for r in read_json_records(spark, str(tmp_path), SCHEMA).collect())
    assert ids == [*range(40), 100, 101, 200]


def test_writing_no_records_reads_back_as_none(spark, tmp_path):
    path = str(tmp_path / "none")
    assert not write_json_records(spark.createDataFrame([], SCHEMA), path)
    assert read_written_records(spark, path, SCHEMA).count() == 0


@pytest.mark.parametrize("body, text", [
    ("<p>a</p><script>if (x <!--y) {}</script><p>b</p>", "a b"),
    ("<p>a</p><!-- <script> --><p>b</p>", "a b"),
])
def test_the_first_of_comment_and_script_to_open_hides_the_other(spark, body, text):
    assert spark.createDataFrame([(body,)], "c STRING").select(html_to_text("c")).first()[0] == text


def test_a_model_is_loaded_once_for_all_copies_of_its_loader():
    loads = []

    def copy_of_loader(width):
        return cloudpickle.loads(cloudpickle.dumps(lambda: width))

    for width in (3, 3, 4):
        loader = copy_of_loader(width)
        models.worker_model(models.loader_key(loader), lambda: loads.append(width) or loader())
    assert loads == [3, 4]
