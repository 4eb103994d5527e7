"""Named queries over a folder of landed feeds: the layer tables.

Each query takes a session and the folder holding the feed tables and returns
a DataFrame. Queries that build a stored table write it under a fresh folder
of the session's checkpoint root and return what readers of that table see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import conform
from tickerlake.plans import jobs, layers
from tickerlake.schemas import (
    MARKET_EVENTS_COLUMNS, NEWS_ANALYTICS_COLUMNS, SILVER_NEWS_COLUMNS, SILVER_STOCKS_COLUMNS,
    STOCK_ANALYTICS_COLUMNS,
)
from tickerlake.session import work_folder
from tickerlake.sources import Feeds, sinks


# ---------------------------------------------------------------- shared plans

def bronze_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Current-landing quote rows, stamped (not persisted)."""
    return layers.bronze_stocks(Feeds(spark, folder).quote_landings)


def bronze_live_news(spark: SparkSession, folder: str) -> DataFrame:
    """Current-landing live news rows, stamped (not persisted)."""
    return layers.bronze_news(Feeds(spark, folder).news_landings)


def cleaned_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned headline archive (not persisted)."""
    return conform.clean_headlines(Feeds(spark, folder).headline_archive)


def silver_stocks_plan(spark: SparkSession, folder: str, drop_nan: bool = False) -> DataFrame:
    return layers.silver_stocks(bronze_quotes(spark, folder), drop_nan)


def silver_news_plan(spark: SparkSession, folder: str, keys=("news_id",)) -> DataFrame:
    return layers.silver_news(bronze_live_news(spark, folder), cleaned_headlines(spark, folder),
                              keys)


def live_silver_news_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The live ('Yahoo') part of silver news."""
    return layers.silver_news(bronze_live_news(spark, folder), None)


def stock_analytics_plan(spark: SparkSession, folder: str) -> DataFrame:
    return layers.stock_analytics(silver_stocks_plan(spark, folder))


def news_analytics_plan(spark: SparkSession, folder: str) -> DataFrame:
    return layers.news_analytics(silver_news_plan(spark, folder))


def stored_silver(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Silver prices and news computed once and stored under the work folder.

    The same-day join reads each side twice (matched rows and bars without
    news), so both inputs are stored rather than recomputed from the feeds.
    """
    root = work_folder(spark, "silver")
    stocks = sinks.materialize(spark, silver_stocks_plan(spark, folder), f"{root}/stocks")
    news = sinks.materialize(spark, silver_news_plan(spark, folder), f"{root}/news")
    return stocks, news


def market_events_plan(spark: SparkSession, folder: str) -> DataFrame:
    return layers.market_events(*stored_silver(spark, folder))


# ---------------------------------------------------------------- stored layers

def bronze_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Quote snapshots: one folder per run date holding its current landing."""
    lake = jobs.Lake(work_folder(spark, "bronze_stocks"))
    jobs.write_bronze_stocks(Feeds(spark, folder).quote_landings, lake)
    return jobs.read_bronze_stocks(spark, lake)


def bronze_news(spark: SparkSession, folder: str) -> DataFrame:
    """Live news snapshots per run date; the stamped archive is written beside."""
    feeds = Feeds(spark, folder)
    lake = jobs.Lake(work_folder(spark, "bronze_news"))
    jobs.write_bronze_news(feeds.news_landings, lake)
    jobs.write_clean_headlines(feeds.headline_archive, lake)
    jobs.write_bronze_headlines(spark, lake)
    return jobs.read_bronze_news(spark, lake)


def clean_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned archive as written: title, UTC day, stock."""
    lake = jobs.Lake(work_folder(spark, "clean_headlines"))
    jobs.write_clean_headlines(Feeds(spark, folder).headline_archive, lake)
    return jobs.read_clean_headlines(spark, lake)


def silver_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Silver prices, written by year and month and read back."""
    root = work_folder(spark, "silver_stocks")
    sinks.write_partitioned(silver_stocks_plan(spark, folder), root, jobs.STOCK_CLUSTER)
    return sinks.read_partitioned(spark, root, SILVER_STOCKS_COLUMNS)


def silver_stocks_drop_nan(spark: SparkSession, folder: str) -> DataFrame:
    """Silver prices where a NaN price or volume invalidates a delivery."""
    root = work_folder(spark, "silver_stocks_drop_nan")
    sinks.write_partitioned(silver_stocks_plan(spark, folder, drop_nan=True), root,
                            jobs.STOCK_CLUSTER)
    return sinks.read_partitioned(spark, root, SILVER_STOCKS_COLUMNS)


def silver_news(spark: SparkSession, folder: str) -> DataFrame:
    """Silver news, written by year and month and read back."""
    root = work_folder(spark, "silver_news")
    sinks.write_partitioned(silver_news_plan(spark, folder), root, jobs.NEWS_CLUSTER)
    return sinks.read_partitioned(spark, root, SILVER_NEWS_COLUMNS)


def silver_news_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Silver news keeping one row per (ticker, article id)."""
    root = work_folder(spark, "silver_news_per_ticker")
    sinks.write_partitioned(silver_news_plan(spark, folder, keys=("ticker", "news_id")), root,
                            jobs.NEWS_CLUSTER)
    return sinks.read_partitioned(spark, root, SILVER_NEWS_COLUMNS)


def gold_market_events(spark: SparkSession, folder: str) -> DataFrame:
    """Bars with same-day news and price moves, written and read back."""
    root = work_folder(spark, "gold_market_events")
    sinks.write_partitioned(market_events_plan(spark, folder), root, jobs.EVENT_CLUSTER)
    return sinks.read_partitioned(spark, root, MARKET_EVENTS_COLUMNS)


def gold_stock_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price metrics, written and read back."""
    root = work_folder(spark, "gold_stock_analytics")
    sinks.write_partitioned(stock_analytics_plan(spark, folder), root, jobs.EVENT_CLUSTER)
    return sinks.read_partitioned(spark, root, STOCK_ANALYTICS_COLUMNS)


def gold_news_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily news activity, written with at most four files per month."""
    root = work_folder(spark, "gold_news_analytics")
    sinks.write_compacted(news_analytics_plan(spark, folder), root, max_files=4)
    return sinks.read_partitioned(spark, root, NEWS_ANALYTICS_COLUMNS)


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """The whole refresh over every landing: rows per written table."""
    feeds = Feeds(spark, folder)
    return jobs.refresh_all(spark, work_folder(spark, "refresh_all"), feeds.quote_landings,
                            feeds.news_landings, feeds.headline_archive)


def backfill_headline_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and stamp the archive, then rebuild silver news with the live feed."""
    feeds = Feeds(spark, folder)
    return jobs.backfill_headline_archive(spark, work_folder(spark, "backfill"),
                                          feeds.headline_archive, feeds.news_landings)


def backfill_keyed_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Silver prices from the landings and the quote files in the ticker-keyed layout."""
    feeds = Feeds(spark, folder)
    return jobs.backfill_keyed_quotes(spark, work_folder(spark, "keyed_backfill"),
                                      feeds.quote_landings, feeds.keyed_quote_files)
