"""Tables derived from the streamed silver tables, refreshed after each batch.

Daily activity and hourly counts live in the same calendar month as the
articles they count, so after a batch only the months it rewrote are
recomputed. Bursts (sessions of articles less than two hours apart) can span
months, so they are recomputed for the tickers of the rewritten months, kept
in hash buckets of the ticker so only touched buckets are rewritten. Market
events join bars and articles of the same UTC day, so a month of events
depends only on that month of both tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions import calendar_parts, utc_date
from tickerlake.plans import layers
from tickerlake.schemas import (
    MARKET_EVENTS_COLUMNS, NEWS_ANALYTICS_COLUMNS, SILVER_NEWS, SILVER_NEWS_COLUMNS,
    SILVER_STOCKS_COLUMNS, struct_of,
)
from tickerlake.sources import sinks

HOURLY_COLUMNS = ["ticker", "window_start", "window_end", "articles"]
BURSTS = struct_of("ticker string, session_start timestamp, session_end timestamp, articles bigint")
BURST_BUCKETS = 16
BURST_GAP = dt.timedelta(hours=2)
BURST_MIN_ARTICLES = 3


def _in_months(months):
    cond = F.lit(False)
    for year, month in months:
        cond = cond | ((F.col("year") == year) & (F.col("month") == month))
    return cond


def _replace_months(spark: SparkSession, rows: DataFrame, root: str, staging: str,
                    months: set[tuple[int, int]]) -> None:
    sinks.replace_months(spark, root, rows, months, staging)


def hourly_counts(news: DataFrame) -> DataFrame:
    """Articles per ticker and whole UTC hour of publication."""
    hour = F.window("event_time", "1 hour")
    return (news.groupBy("ticker", hour.alias("w"))
            .agg(F.count(F.lit(1)).alias("articles"))
            .select("ticker", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "articles"))


def news_bursts(news: DataFrame, gap: dt.timedelta = BURST_GAP,
                min_articles: int = BURST_MIN_ARTICLES) -> DataFrame:
    """Sessions of a ticker's articles separated by less than ``gap``.

    A session ends ``gap`` after its last article.
    """
    # Articles in one span of length ``gap`` always belong together, so they are
    # counted first; a ticker's window then has at most one row per span, however
    # many articles the ticker has.
    span = F.floor(F.unix_micros("event_time") / F.lit(gap // dt.timedelta(microseconds=1)))
    spans = (news.where(F.col("event_time").isNotNull()).groupBy("ticker", span.alias("span"))
             .agg(F.count(F.lit(1)).alias("articles"), F.min("event_time").alias("first"),
                  F.max("event_time").alias("last")))
    in_time = Window.partitionBy("ticker").orderBy("span")
    apart = F.col("first") >= F.lag("last").over(in_time) + F.lit(gap)
    numbered = (spans.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
                .withColumn("session", F.sum("starts").over(in_time)))
    return (numbered.groupBy("ticker", "session")
            .agg(F.sum("articles").alias("articles"), F.min("first").alias("session_start"),
                 (F.max("last") + F.lit(gap)).alias("session_end"))
            .where(F.col("articles") >= min_articles)
            .select("ticker", "session_start", "session_end", "articles"))


def _reaches(months):
    """Whether a burst has time in common with one of the months."""
    cond = F.lit(False)
    for year, month in months:
        start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
        cond = cond | ((F.col("session_end") >= start)
                       & (F.col("session_start") < F.add_months(start, 1)))
    return cond


def _bucket(col: str = "ticker"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BURST_BUCKETS)).cast("int")


class NewsDerived:
    """Daily activity, hourly counts and bursts kept beside a streamed news table."""

    def __init__(self, spark: SparkSession, news_table: str, root: str):
        self.spark = spark
        self.news_table = news_table
        self.root = root.rstrip("/")
        self.activity = f"{self.root}/activity"
        self.hourly = f"{self.root}/hourly"
        self.bursts = f"{self.root}/bursts"

    def news(self) -> DataFrame:
        return sinks.read_partitioned(self.spark, self.news_table, SILVER_NEWS_COLUMNS)

    def refresh(self, batch_id: int, months: set[tuple[int, int]]) -> None:
        news = self.news().where(_in_months(months))
        _replace_months(self.spark, layers.news_analytics(news), self.activity,
                        f"{self.root}/staging/activity-{batch_id}", months)
        hourly = hourly_counts(news).withColumns(calendar_parts(utc_date(F.col("window_start"))))
        _replace_months(self.spark, hourly.drop("day"), self.hourly,
                        f"{self.root}/staging/hourly-{batch_id}", months)
        changed = news.select("ticker")
        if sinks.is_committed(self.spark, self.bursts):
            # A ticker that lost its articles of a month shows in its old bursts only.
            changed = changed.union(self.read_bursts().where(_reaches(months)).select("ticker"))
        buckets = [r[0] for r in changed.select(_bucket().alias("b")).distinct().collect()]
        if buckets:
            touched = self.news().where(_bucket().isin(buckets))
            bursts = news_bursts(touched).withColumn("bucket", _bucket())
            sinks.replace_partition_set(self.spark, self.bursts, bursts, ["bucket"],
                                        {(b,) for b in buckets},
                                        f"{self.root}/staging/bursts-{batch_id}")

    def read_activity(self) -> DataFrame:
        return sinks.read_partitioned(self.spark, self.activity, NEWS_ANALYTICS_COLUMNS)

    def read_hourly(self) -> DataFrame:
        return sinks.read_partitioned(self.spark, self.hourly, HOURLY_COLUMNS)

    def read_bursts(self) -> DataFrame:
        return self.spark.read.schema(BURSTS).parquet(self.bursts).select(*BURSTS.names)


class EventsDerived:
    """Market events kept beside streamed silver prices and news."""

    def __init__(self, spark: SparkSession, stocks_table: str, news_table: str, root: str):
        self.spark = spark
        self.stocks_table = stocks_table
        self.news_table = news_table
        self.root = root.rstrip("/")

    def refresh(self, batch_id: int, months: set[tuple[int, int]]) -> None:
        if not (sinks.is_committed(self.spark, self.stocks_table)):
            return
        stocks = sinks.read_partitioned(self.spark, self.stocks_table, SILVER_STOCKS_COLUMNS)
        stocks = stocks.where(_in_months(months))
        if sinks.is_committed(self.spark, self.news_table):
            news = sinks.read_partitioned(self.spark, self.news_table, SILVER_NEWS_COLUMNS)
            news = news.where(_in_months(months))
        else:
            news = self.spark.createDataFrame([], SILVER_NEWS)
        events = layers.market_events(stocks, news)
        _replace_months(self.spark, events, self.root, f"{self.root}_staging/{batch_id}", months)

    def read(self) -> DataFrame:
        return sinks.read_partitioned(self.spark, self.root, MARKET_EVENTS_COLUMNS)
