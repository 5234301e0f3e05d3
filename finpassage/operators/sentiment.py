"""News volume and sentiment per ticker and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpassage.operators.articles import polarity_label

DAY_MICROS = 86_400_000_000


def ticker_sentiment_daily(articles: DataFrame, feed: DataFrame) -> DataFrame:
    """Articles and feed items per ticker and UTC day, with item labels and mean polarity.

    Versions and repeats of an article count once a day. Feed items without a date that
    starts with YYYY-MM-DD are left out; NaN polarities count as null. Both sides are
    aggregated before they are joined, so a crowded ticker is one row per day by then.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / DAY_MICROS).cast("int"))
    news = (articles.select("id", utc_day.alias("day"), F.explode("symbols").alias("ticker"))
            .where("ticker is not null").groupBy("ticker", "day").agg(F.count_distinct("id").alias("articles")))
    written = F.substring("date", 1, 10)
    polarity = F.col("sentiment.polarity")
    items = (feed.select("ticker", F.when(written.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), written).alias("written"),
                         F.when(~F.isnan(polarity), polarity).alias("polarity"))
             .select("ticker", F.expr("try_cast(written AS DATE)").alias("day"), "polarity",
                     polarity_label("polarity").alias("label"))
             .where("ticker is not null and day is not null").groupBy("ticker", "day")
             .agg(F.count(F.lit(1)).alias("items"),
                  *[F.count_if(F.col("label") == name).alias(name.lower()) for name in ("Negative", "Neutral", "Positive")],
                  F.round(F.avg("polarity"), 9).alias("mean_polarity")))
    counts = ["articles", "items", "negative", "neutral", "positive"]
    return (news.join(items, ["ticker", "day"], "full").fillna(0, subset=counts)
            .select("ticker", "day", *counts, "mean_polarity"))
