"""Features of price series: trailing figures per bar, and moves around news spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import utc_date

TRAILING_BARS = 20
BARS_AROUND_EVENT = 5


def trailing_price_features(closes: DataFrame, bars: int = TRAILING_BARS) -> DataFrame:
    """Return, moving average, volatility and drawdown of every (ticker, event_date).

    ``closes`` has an ``adj_close`` per bar; those that are NaN, infinite or not above 0
    are left out. A ticker's bars count in date order, however many days lie between.
    """
    close = F.col("adj_close")
    usable = closes.where((close > 0) & (close < float("inf")))  # NaN is above all numbers
    series = Window.partitionBy("ticker").orderBy("event_date")
    trailing = series.rowsBetween(1 - bars, 0)
    change = F.col("return_1")
    return (usable.withColumn("return_1", close / F.lag(close).over(series) - 1)
            .select("ticker", "event_date", "adj_close", "return_1",
                    F.when(F.count(close).over(trailing) == bars, F.avg(close).over(trailing))
                    .alias(f"avg_close_{bars}"),
                    F.when(F.count(change).over(trailing) == bars, F.stddev_samp(change).over(trailing))
                    .alias(f"volatility_{bars}"),
                    (close / F.max(close).over(series.rowsBetween(Window.unboundedPreceding, 0)) - 1)
                    .alias("drawdown")))


def moves_around_events(features: DataFrame, events: DataFrame, reach: int = BARS_AROUND_EVENT,
                        ) -> DataFrame:
    """Average ``return_1`` of the bars before and after events, one row per offset.

    ``events`` are (ticker, event_date); those without a bar are left out. Every event asks
    for its neighbours by bar number, so nothing is compared but matching keys.
    """
    number = F.row_number().over(Window.partitionBy("ticker").orderBy("event_date"))
    bars = features.select("ticker", "event_date", "return_1", number.alias("bar"))
    offsets = F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("bar_offset")
    asked = (bars.join(events.select("ticker", "event_date"), ["ticker", "event_date"])
             .select("ticker", "bar", offsets)
             .select("ticker", "bar_offset", (F.col("bar") + F.col("bar_offset")).alias("bar")))
    moves = (asked.join(bars.where(F.col("return_1").isNotNull()), ["ticker", "bar"])
             .groupBy("bar_offset")
             .agg(F.count(F.lit(1)).alias("events"), F.avg("return_1").alias("avg_return"),
                  F.avg((F.col("return_1") > 0).cast("double")).alias("share_up")))
    every = features.sparkSession.range(-reach, reach + 1).select(F.col("id").cast("int").alias("bar_offset"))
    return every.join(moves, "bar_offset", "left").select(
        "bar_offset", F.coalesce("events", F.lit(0)).alias("events"), "avg_return", "share_up")


def monthly_news_coverage(stocks: DataFrame, news: DataFrame) -> DataFrame:
    """Per ticker and month: trading days, those with an article on the day, and their share."""
    covered = news.select("ticker", utc_date(F.col("event_time")).alias("event_date")).distinct()
    days = stocks.select("ticker", "event_date", "year", "month").join(
        covered.withColumn("covered", F.lit(1)), ["ticker", "event_date"], "left")
    return days.groupBy("ticker", "year", "month").agg(
        F.count(F.lit(1)).alias("trading_days"), F.count("covered").alias("news_days"),
        (F.count("covered") / F.count(F.lit(1))).alias("coverage"))
