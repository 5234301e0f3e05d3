"""Token profiles and word statistics of a Q&A corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finpassage.functions.tokens import DEFAULT_TOKENIZER
from finpassage.session import cut_lineage

PROFILE_FIELDS = ("input", "output", "total")


def token_counts(records: DataFrame, tokenizer=DEFAULT_TOKENIZER) -> DataFrame:
    """Adds instruction/input/output token counts (null text counts 0) and their total."""
    out = records.withColumns({
        "instruction_tokens": tokenizer.count("instruction"),
        "input_tokens": tokenizer.count("input"),
        "output_tokens": tokenizer.count("output"),
    })
    return out.withColumn("total_tokens", F.col("instruction_tokens") + F.col("input_tokens") + F.col("output_tokens"))


def token_budget_filter(counted: DataFrame, limit: int = 512) -> DataFrame:
    """Rows whose combined token count is at most ``limit``."""
    return counted.where(F.col("total_tokens") <= limit)


def _long_counts(counted: DataFrame, group_cols=()) -> DataFrame:
    """One row per record and profiled field: (field, n)."""
    return counted.select(*group_cols, F.stack(
        F.lit(3), F.lit("input"), F.col("input_tokens"), F.lit("output"), F.col("output_tokens"),
        F.lit("total"), F.col("total_tokens")).alias("field", "n"))


def token_stats(counted: DataFrame, group_cols=(), approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per field: mean rounded half to even, min, max and quartiles.

    Exact quartiles use ``percentile`` (linear interpolation between closest ranks), whose
    state is a map of distinct counts, small because token counts repeat. ``approx``
    switches to ``percentile_approx`` for very large corpora.
    """
    long = _long_counts(counted, group_cols)
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    pct = F.percentile_approx("n", qs, accuracy) if approx else F.percentile("n", qs)
    stats = long.groupBy(*group_cols, "field").agg(
        F.count("n").alias("rows"),
        F.bround(F.avg("n"), 0).cast("bigint").alias("mean"), F.min("n").alias("min"), F.max("n").alias("max"),
        pct.alias("_q"))
    if not group_cols:
        # A field without rows has null statistics instead of no row.
        fields = empty_field_stats(counted.sparkSession)
        stats = fields.join(stats, "field", "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    return stats.select(*group_cols, "field", "rows", "mean", "min", "max",
                        F.col("_q")[0].cast("double").alias("p25"), F.col("_q")[1].cast("double").alias("p50"),
                        F.col("_q")[2].cast("double").alias("p75"))


def empty_field_stats(spark, fields=PROFILE_FIELDS) -> DataFrame:
    return spark.createDataFrame([(f,) for f in fields], "field STRING")


def token_histogram(counted: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins of token counts per field; the last bin includes the maximum.

    A zero-width range is widened by 0.5 on each side. Every bin 1..bins is returned, empty
    ones with count 0. The corpus is read once, into one row per field and distinct count;
    ranges and bins follow from that small table.
    """
    counts = _long_counts(counted).groupBy("field", "n").agg(F.count(F.lit(1)).alias("rows"))
    least, most = (f("n").over(Window.partitionBy("field")) for f in (F.min, F.max))
    widen = F.when(least == most, 0.5).otherwise(0.0)
    ranged = counts.select("field", "n", "rows", (least - widen).alias("lo0"), (most + widen).alias("hi0"))
    raw_bin = F.floor((F.col("n") - F.col("lo0")) * bins / (F.col("hi0") - F.col("lo0"))).cast("int") + 1
    filled = (ranged.groupBy("field", "lo0", "hi0", F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)).alias("bin"))
              .agg(F.sum("rows").alias("rows"))
              .groupBy("field", "lo0", "hi0").agg(F.map_from_entries(F.collect_list(F.struct("bin", "rows"))).alias("filled")))
    width = (F.col("hi0") - F.col("lo0")) / bins
    return filled.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))).select(
        "field", "bin", (F.col("lo0") + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("bin") == bins, F.col("hi0")).otherwise(F.col("lo0") + F.col("bin") * width).alias("hi"),
        F.coalesce(F.try_element_at("filled", "bin"), F.lit(0)).cast("bigint").alias("count"))


def stack_text_columns(records: DataFrame, fields=("input", "output")) -> DataFrame:
    """Question and answer columns stacked into one corpus: (row_id, field, text)."""
    args = []
    for f in fields:
        args += [F.lit(f), F.col(f)]
    return records.select("row_id", F.stack(F.lit(len(fields)), *args).alias("field", "text"))


# Word pattern of the term counter: starts with a letter, digit or underscore, then may
# continue with those or ASCII apostrophes.
TERM_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"


def term_frequencies(texts: DataFrame, n: int = 200, stop_words=(), text_col: str = "text") -> DataFrame:
    """The n most frequent lower-cased terms with count and weight (count over top count)."""
    cleaned = F.translate(F.col(text_col), ".,", "")
    words = texts.select(F.explode(F.regexp_extract_all(cleaned, F.lit(TERM_PATTERN), 0)).alias("w"))
    terms = words.select(F.regexp_replace(F.lower("w"), "'s$", "").alias("term"))
    terms = terms.where(~F.col("term").rlike(r"^\p{Nd}+$") & (F.length("term") > 0))
    if stop_words:
        stops = [s.lower() for s in stop_words]
        terms = terms.where(~F.col("term").isin(stops))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), "term").limit(n)
    # At most n rows reach this window.
    w = Window.partitionBy(F.lit(0))
    return top.withColumn("weight", F.col("count") / F.max("count").over(w)).select("term", "count", "weight")


def term_list(text: Column) -> Column:
    """The terms of a text in order, as ``term_frequencies`` counts them."""
    words = F.regexp_extract_all(F.translate(text, ".,", ""), F.lit(TERM_PATTERN), 0)
    terms = F.transform(words, lambda w: F.regexp_replace(F.lower(w), "'s$", ""))
    return F.filter(terms, lambda t: ~t.rlike(r"^\p{Nd}+$") & (F.length(t) > 0))


def _without_plurals(counts: DataFrame, terms: DataFrame, column: str) -> DataFrame:
    """``column`` with each plural of a term that its stage also has in the singular replaced by that."""
    plural = F.col("term").endswith("s") & ~F.col("term").endswith("ss")
    singular = terms.where(plural).select("stage", F.col("term").alias(column), F.expr("left(term, length(term) - 1)").alias("_one"))
    known = singular.join(terms.select("stage", F.col("term").alias("_one")), ["stage", "_one"])
    return counts.join(known, ["stage", column], "left").withColumn(column, F.coalesce("_one", column)).drop("_one")


def _leading(counts: DataFrame, kind: str, n: int) -> DataFrame:
    """The n highest counts of every stage, ties by term."""
    place = F.row_number().over(Window.partitionBy("stage").orderBy(F.desc("count"), "term"))
    top = counts.withColumn("_place", place).where(F.col("_place") <= n)
    share = F.col("count") / F.max("count").over(Window.partitionBy("stage"))
    return top.select("stage", F.lit(kind).alias("kind"), "term", "count", share.alias("weight"))


def leading_terms(texts: DataFrame, n: int = 200, least_association: float = 30.0) -> DataFrame:
    """The ``n`` most frequent words and word pairs of every ``stage`` of a corpus.

    Plurals count as the singular where the stage has both. A pair is two different words next
    to each other, in order, that are associated: twice the log-likelihood ratio of how often
    they meet, against chance, exceeds ``least_association``. Texts are cut into counts in every task
    first, so all joins work on the vocabulary, not on the corpus.
    """
    lists = texts.select("stage", term_list(F.col("text")).alias("terms"))
    single = lists.select("stage", F.explode("terms").alias("term")).groupBy("stage", "term").agg(F.count("*").alias("count"))
    single = cut_lineage(single)
    following = F.arrays_zip(F.col("terms").alias("first"), F.expr("slice(terms, 2, greatest(size(terms) - 1, 0))").alias("second"))
    pairs = (lists.select("stage", F.inline(following)).toDF("stage", "first", "second").where("second is not null")
             .groupBy("stage", "first", "second").agg(F.count("*").alias("count")))
    words = cut_lineage(_without_plurals(single, single, "term").groupBy("stage", "term").agg(F.sum("count").alias("count")))
    for side in ("first", "second"):
        pairs = _without_plurals(pairs, single, side)
    pairs = pairs.where("first <> second").groupBy("stage", "first", "second").agg(F.sum("count").alias("c12"))
    for side, name in (("first", "c1"), ("second", "c2")):
        pairs = pairs.join(words.select("stage", F.col("term").alias(side), F.col("count").alias(name)), ["stage", side])
    # One row per stage.
    pairs = pairs.join(F.broadcast(words.groupBy("stage").agg(F.sum("count").alias("n"))), "stage")
    c12, c1, c2, total = (F.col(name).cast("double") for name in ("c12", "c1", "c2", "n"))
    cells = [(c12, c1 * c2), (c1 - c12, c1 * (total - c2)), (c2 - c12, (total - c1) * c2),
             (total - c1 - c2 + c12, (total - c1) * (total - c2))]
    association = sum(F.when(seen > 0, 2 * seen * F.log(seen * total / chance)).otherwise(0.0) for seen, chance in cells)
    linked = pairs.where(association > least_association).select(
        "stage", F.concat_ws(" ", "first", "second").alias("term"), F.col("c12").alias("count"))
    return _leading(words, "word", n).unionByName(_leading(linked, "pair", n))


def perplexity(tokens: DataFrame, nll_col: str = "nll") -> DataFrame:
    """exp(sum of all per-token losses / number of tokens): a mean over tokens, one row.

    Null losses count neither in the sum nor in the number.
    """
    known = tokens.select(F.filter(nll_col, lambda x: x.isNotNull()).alias("nll"))
    per_row = known.select(F.aggregate("nll", F.lit(0.0).cast("double"), lambda a, x: a + x).alias("s"),
                           F.size("nll").alias("n"))
    agg = per_row.where(F.col("n") > 0).agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    return agg.select(F.exp(F.try_divide(F.col("s"), F.col("n"))).alias("perplexity"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_tokens"))
