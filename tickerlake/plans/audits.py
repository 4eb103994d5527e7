"""Named audit queries: quarantines, profiles, duplicate checks and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import audit, conform
from tickerlake.plans import jobs, layers
from tickerlake.plans.queries import (
    bronze_live_news, bronze_quotes, cleaned_headlines, market_events_plan,
    news_analytics_plan, silver_news_plan, silver_stocks_plan, stock_analytics_plan,
)
from tickerlake.session import work_folder
from tickerlake.sources import file_manifest as manifest_of, sinks

PROFILED_QUOTE_COLUMNS = [
    "ticker", "event_time", "open_price", "high_price", "low_price", "close_price",
    "volume", "dividends", "stock_splits", "ingestion_timestamp", "source_system",
]


def _valid_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return layers.valid_quotes(bronze_quotes(spark, folder))


def _valid_news(spark: SparkSession, folder: str) -> DataFrame:
    return layers.valid_news(bronze_live_news(spark, folder), cleaned_headlines(spark, folder))


def rejected_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Current-landing quote rows silver drops, with the first failed check."""
    current = bronze_quotes(spark, folder)
    root = work_folder(spark, "quarantine_quotes")
    sinks.write_parquet(conform.rejected_quote_rows(current), root)
    return sinks.read_committed(spark, root)


def rejected_news(spark: SparkSession, folder: str) -> DataFrame:
    """Live and archive news rows silver drops, with the first failed check."""
    root = work_folder(spark, "quarantine_news")
    rows = conform.rejected_news_rows(bronze_live_news(spark, folder),
                                      cleaned_headlines(spark, folder))
    sinks.write_parquet(rows, root)
    return sinks.read_committed(spark, root)


def rows_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Silver news rows per source system."""
    return audit.rows_by(silver_news_plan(spark, folder), ["source_system"])


def non_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Present values per column of the normalised quotes, before validation."""
    quotes = layers.normalized_quotes(bronze_quotes(spark, folder))
    return audit.non_null_profile(quotes, PROFILED_QUOTE_COLUMNS)


def exact_duplicate_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid bars delivered more than once with identical time, prices and volume."""
    keys = ["ticker", "event_time", "open_price", "high_price", "low_price", "close_price",
            "volume"]
    return audit.grain_violations(_valid_quotes(spark, folder), keys)


def quote_grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-days with more than one valid delivery before deduplication."""
    return audit.grain_violations(_valid_quotes(spark, folder), ["ticker", "event_date"])


def duplicate_news_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Article ids repeated in validated news before deduplication."""
    return audit.duplicate_ids(_valid_news(spark, folder))


def top_duplicate_news_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most repeated article ids."""
    return audit.top_by_count(audit.duplicate_ids(_valid_news(spark, folder)), ["news_id"], 20)


def duplicate_event_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Market event rows repeated on ticker, bar time and article id."""
    return audit.duplicate_event_groups(market_events_plan(spark, folder))


def news_id_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Total market event rows against distinct article ids."""
    return audit.news_id_cardinality(market_events_plan(spark, folder))


def duplicate_event_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Market event rows beyond the distinct complete keys."""
    return audit.duplicate_event_rows(market_events_plan(spark, folder))


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Largest repeat, surplus rows and number of duplicate event groups."""
    return audit.duplicate_summary(audit.duplicate_event_groups(market_events_plan(spark, folder)))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row count per gold table."""
    return audit.table_row_counts({
        "market_events": market_events_plan(spark, folder),
        "stock_analytics": stock_analytics_plan(spark, folder),
        "news_analytics": news_analytics_plan(spark, folder),
    })


def preview_events(spark: SparkSession, folder: str) -> DataFrame:
    """A few market event rows, unsorted."""
    return audit.preview(market_events_plan(spark, folder), 20)


def earliest_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty silver bars by trading day, then ticker."""
    return audit.earliest(silver_stocks_plan(spark, folder), ["event_date", "ticker"], 20)


def latest_news_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most recent ticker-days of news activity."""
    return (news_analytics_plan(spark, folder)
            .orderBy(F.col("event_date").desc(), F.col("ticker").asc()).limit(20))


def rows_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Market event rows per ticker, largest first."""
    return audit.rows_by_ticker(market_events_plan(spark, folder))


def zero_open_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose open is zero, where the percent move is undefined."""
    return (stock_analytics_plan(spark, folder).where(F.col("open_price") == 0)
            .select("ticker", "event_time", "close_price", "price_change",
                    "price_change_percent"))


def events_without_news(spark: SparkSession, folder: str) -> DataFrame:
    """Market event rows of bars with no same-day article."""
    return (market_events_plan(spark, folder).where(F.col("title").isNull())
            .select("ticker", "event_time", "price_change"))


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Data files of the written stock analytics table: path, partition, size, rows."""
    root = work_folder(spark, "stock_analytics_files")
    sinks.write_partitioned(stock_analytics_plan(spark, folder), root, jobs.EVENT_CLUSTER)
    return manifest_of(spark, root)

