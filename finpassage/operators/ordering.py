"""Order-sensitive jobs on a DataFrame, which has no row positions of its own.

Global positions are computed without funnelling the corpus through one partition. The sort keys
alone are first cut into ranges; each range's first key and total (one small row per range)
then place every row in its range, and a window inside each range adds the local running
count, so whole rows are shuffled once. Small top-k and sample sizes use Spark's ordered limit instead.

An order is a list of columns, all ascending; a number is negated to sort it downwards.
"""

from __future__ import annotations

import math
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Ordered limits up to this size run as a top-k; larger ones use global positions.
MAX_ORDERED_LIMIT = 100_000


def _ranges(df: DataFrame, n_ranges: int | None) -> int:
    if n_ranges:
        return n_ranges
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _sort_key(df: DataFrame, order: list[Column]) -> Column:
    """The order as one struct; times as microseconds, which no time zone can shift on the way."""
    types = [kind for _, kind in df.select(*order).dtypes]
    return F.struct(*[(F.unix_micros(c) if kind == "timestamp" else c).alias(f"k{i}")
                      for i, (c, kind) in enumerate(zip(order, types))])


def _literal(key, schema: StructType) -> Column:
    return F.struct(*[F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(key, schema.fields)])


def _count_up_to(bounds: Column, n: int, key: Column) -> Column:
    """How many of the ``n`` ascending ``bounds`` are at most ``key``, by halving steps."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(n.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(F.get(bounds, found + step - 1) <= key, found + step)
                       .otherwise(found))


def ordered_offsets(df: DataFrame, order: list[Column], weight: Column | None = None,
                    n_ranges: int | None = None, out_col: str = "_start") -> DataFrame:
    """Adds ``out_col``: the sum of ``weight`` (default 1) over all rows before each row.

    The order must be total (unique keys). ``df`` is read twice, the first time for its keys and
    weights only, so it must give the same rows both times.
    """
    keyed = df.withColumns({"_key": _sort_key(df, order),
                            "_w": (weight if weight is not None else F.lit(1)).cast("bigint")})
    ranges = (keyed.select("_key", "_w").repartitionByRange(_ranges(df, n_ranges), "_key")
              .withColumn("_range", F.spark_partition_id()).groupBy("_range")
              .agg(F.min("_key").alias("first"), F.coalesce(F.sum("_w"), F.lit(0)).alias("total")).orderBy("_range").collect())
    if not ranges:
        return df.withColumn(out_col, F.lit(0).cast("bigint"))
    bounds = F.array(*[_literal(r["first"], keyed.schema["_key"].dataType) for r in ranges])
    before = F.array(*[F.lit(total).cast("bigint") for total in accumulate((r["total"] for r in ranges[:-1]), initial=0)])
    within = F.sum("_w").over(Window.partitionBy("_range").orderBy(*order)
                              .rowsBetween(Window.unboundedPreceding, -1))
    return (keyed.withColumn("_range", _count_up_to(bounds, len(ranges), F.col("_key")) - 1).drop("_key")
            .withColumn(out_col, F.get(before, F.col("_range")) + F.coalesce(within, F.lit(0)))
            .drop("_range", "_w"))


def with_positions(df: DataFrame, order: list[Column], pos_col: str = "pos", n_ranges: int | None = None) -> DataFrame:
    """Adds the 1-based position of each row in a total order."""
    return ordered_offsets(df, order, None, n_ranges, "_start").withColumn(pos_col, F.col("_start") + 1).drop("_start")


def seeded_key(seed: int, id_col: str = "row_id") -> Column:
    """Sort key of the seeded shuffle: hex MD5 of '<seed>:<id>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def seeded_order(seed: int, id_col: str = "row_id") -> list[Column]:
    return [seeded_key(seed, id_col), F.col(id_col)]


def _first_n(df: DataFrame, order: list[Column], n: int, pos_col: str) -> DataFrame:
    if n <= MAX_ORDERED_LIMIT:
        top = df.orderBy(*order).limit(n)
        # At most n rows reach this window.
        return top.withColumn(pos_col, F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("bigint"))
    return with_positions(df, order, pos_col).where(F.col(pos_col) <= n)


def top_k_by_tokens(counted: DataFrame, k: int = 2500) -> DataFrame:
    """The k rows with most ``total_tokens``, the lower row_id first on ties, ranked 1..k."""
    return _first_n(counted, [-F.col("total_tokens"), F.col("row_id")], k, "rank")


def head_samples(records: DataFrame, n: int | None = None) -> DataFrame:
    """The n rows with the lowest row_id; all rows when n is None."""
    if n is None:
        return records
    return records.orderBy("row_id").limit(n)


def seeded_sample(records: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """The first n rows of the seeded shuffle with their 1-based position."""
    return _first_n(records, seeded_order(seed), n, "pos")


def split_test_size(n: int, test_share: float) -> int:
    """ceil(test_share x n) in exact decimal arithmetic."""
    return int(math.ceil(Decimal(str(test_share)) * n))


def train_test_split(records: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: the first ceil(test_share x n) rows of the seeded order are 'test'."""
    last = _nth_in_seeded_order(records, seed, test_share)
    if last is None:
        return records.withColumn("split", F.lit("train"))
    key = seeded_key(seed)
    is_test = (key < last["k"]) | ((key == last["k"]) & (F.col("row_id") <= last["row_id"]))
    return records.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


def _nth_in_seeded_order(records: DataFrame, seed: int, test_share: float):
    """Key and id of the last test row, or None without test rows.

    Rows are counted by the first four hex digits of their key (65,536 groups at most);
    only the group that holds the cut is ordered.
    """
    keys = records.select(seeded_key(seed).alias("k"), "row_id")
    head = F.substring("k", 1, 4)
    counts = sorted((r["h"], r["count"]) for r in keys.groupBy(head.alias("h")).count().collect())
    left = split_test_size(sum(n for _, n in counts), test_share)
    if left <= 0:
        return None
    for group, n in counts:
        if left <= n:
            return keys.where(head == group).orderBy("k", "row_id").offset(left - 1).first()
        left -= n
    raise ValueError("the test share must be at most 1")


def select_rows(records: DataFrame, index_list: DataFrame) -> DataFrame:
    """Rows named by an index list (pos, row_id), one per entry, repeated entries repeating."""
    return index_list.select("pos", "row_id").join(records, "row_id")


def stack_positions(records: DataFrame, fields=("input", "output")) -> DataFrame:
    """All values of the first field in row_id order, then the next field's: (pos, row_id, field, text)."""
    n = records.count()
    ranked = with_positions(records.select("row_id", *fields), [F.col("row_id")], "_r")
    texts = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in fields])
    return (ranked.select("_r", "row_id", F.posexplode(texts).alias("_i", "_value"))
            .select((F.col("_r") + F.col("_i") * F.lit(n).cast("bigint")).alias("pos"), "row_id", "_value.field", "_value.text"))
