"""Every version of every article, kept from news history and live feed in one table.

The table holds the versions that each write has seen, in a folder per write, so a load or a
micro-batch that runs again replaces only its own rows. Versions are put in order when the
table is read: late arrivals need no rewrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finpassage.operators.articles import ARTICLE_COLUMNS, article_elements, parse_frame_elements, split_valid
from finpassage.streaming.index import checkpoint_run, overwrite_batch


def _first_sightings(articles: DataFrame, seen: str) -> DataFrame:
    """One row per version: rows that agree in every field of the article, with their earliest time."""
    return articles.groupBy(*ARTICLE_COLUMNS).agg(F.min(seen).alias("first_seen"))


def load_history_versions(articles: DataFrame, path: str, name: str = "history") -> None:
    """Take the valid rows of a landed history into the version table; a second load of ``name`` replaces the first."""
    valid = split_valid(articles)[0].where(F.col("fetched_at").isNotNull())
    overwrite_batch(_first_sightings(valid, "fetched_at"), path, name, 0)


def start_version_stream(frames: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the version table current from the live feed; progress is kept in ``checkpoint``."""
    run = checkpoint_run(checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        accepted = article_elements(parse_frame_elements(batch, "received_at")).where(F.col("reject_reason").isNull())
        overwrite_batch(_first_sightings(accepted, "received_at"), path, run, batch_id)

    writer = frames.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _ends(versions: DataFrame) -> DataFrame:
    """When each version time of an article was superseded: (id, updated_at, valid_to), null for the last.

    The next time is looked up within a day first, then among the days' first times, so an
    article with a large part of all versions is not ordered in one task.
    """
    day = F.date_trunc("day", "updated_at").alias("_day")
    times = versions.select("id", "updated_at", day).distinct()
    days = (times.groupBy("id", "_day").agg(F.min("updated_at").alias("_first"))
            .withColumn("_next_day", F.lead("_first").over(Window.partitionBy("id").orderBy("_day"))).drop("_first"))
    later_that_day = F.lead("updated_at").over(Window.partitionBy("id", "_day").orderBy("updated_at"))
    return (times.withColumn("_later", later_that_day).join(days, ["id", "_day"])
            .select("id", "updated_at", F.coalesce("_later", "_next_day").alias("valid_to")))


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions with ``first_seen`` and ``valid_to``.

    At a time t, an article's current versions are those with updated_at <= t < valid_to; without a
    ``valid_to`` they are current for good. Versions of one time share their end.
    """
    versions = _first_sightings(spark.read.parquet(path), "first_seen")
    return versions.join(_ends(versions), ["id", "updated_at"]).select(*ARTICLE_COLUMNS, "first_seen", "valid_to")
