"""The layers of the daily refresh as pure DataFrame -> DataFrame functions.

bronze   raw rows of the current landing of each run date, stamped with lineage
silver   normalised, validated, one latest row per key
gold     market events (bars x same-day news), stock analytics, news analytics

The writers that persist each layer live in ``tickerlake.plans.jobs``; keeping
the transformations pure lets one Spark plan span several layers when a query
does not need the intermediate tables on disk.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import (
    calendar_parts, day_status, price_change, price_change_percent, trading_range, utc_date,
)
from tickerlake.operators import conform
from tickerlake.operators.dedupe import dedupe_news, dedupe_quotes
from tickerlake.operators.joins import join_same_day
from tickerlake.operators.landing import current_landing
from tickerlake.schemas import (
    MARKET_EVENTS_COLUMNS, NEWS_ANALYTICS_COLUMNS, SILVER_NEWS_COLUMNS,
    SILVER_STOCKS_COLUMNS, STOCK_ANALYTICS_COLUMNS,
)

NEWS_ARTICLE_COLUMNS = ["title", "summary", "provider", "news_id", "canonical_url"]


# ---------------------------------------------------------------- bronze

def bronze_stocks(quote_landings: DataFrame) -> DataFrame:
    """Current landing of each run date, stamped; ``date`` is the run date."""
    rows = current_landing(quote_landings, "run_date", "landed_at")
    return (conform.stamp_lineage(rows, conform.LIVE_SOURCE, F.col("landed_at"))
            .withColumn("date", F.col("run_date")))


def bronze_news(news_landings: DataFrame) -> DataFrame:
    """Current landing of each scraped date, stamped; ``date`` is the scraped date."""
    rows = current_landing(news_landings, "scraped_date", "landed_at")
    return (conform.stamp_lineage(rows, conform.LIVE_SOURCE, F.col("landed_at"))
            .withColumn("date", F.col("scraped_date")))


def bronze_headlines(headlines: DataFrame,
                     ingested_at: dt.datetime = conform.ARCHIVE_INGESTED_AT) -> DataFrame:
    """The cleaned archive stamped as its own bronze table."""
    return conform.stamp_lineage(headlines, conform.ARCHIVE_SOURCE, ingested_at)


# ---------------------------------------------------------------- silver

def normalized_quotes(bronze: DataFrame) -> DataFrame:
    """Bronze quote rows normalised to silver columns, before validation."""
    return conform.normalize_quotes(bronze, conform.LIVE_SOURCE, "ingestion_timestamp")


def valid_quotes(bronze: DataFrame, drop_nan: bool = False) -> DataFrame:
    """Normalised quotes that pass validation, before one bar per day is chosen."""
    return conform.valid_quotes(normalized_quotes(bronze), drop_nan=drop_nan)


def silver_stocks(bronze: DataFrame, drop_nan: bool = False,
                  month_of: tuple[int, int] | None = None) -> DataFrame:
    """One valid, latest bar per (ticker, event_date).

    Validation runs before the dedupe, so an incomplete newer delivery never
    hides a complete older one. ``month_of=(year, month)`` keeps only bars of
    that month; the filter runs before the dedupe (the month is a function of
    the dedupe key, so the result is the same month of the full table).
    """
    valid = valid_quotes(bronze, drop_nan).select(*SILVER_STOCKS_COLUMNS)
    if month_of is not None:
        valid = valid.where((F.col("year") == month_of[0]) & (F.col("month") == month_of[1]))
    return dedupe_quotes(valid, SILVER_STOCKS_COLUMNS).select(*SILVER_STOCKS_COLUMNS)


def news_rows(bronze_live: DataFrame, headlines: DataFrame | None) -> DataFrame:
    """Normalised live and archive news rows (the union), before validation."""
    live = conform.live_news_rows(bronze_live, "ingestion_timestamp")
    if headlines is None:
        return live
    return conform.union_news(conform.archive_news_rows(headlines), live)


def valid_news(bronze_live: DataFrame, headlines: DataFrame | None) -> DataFrame:
    """Validated news rows with calendar columns, before deduplication."""
    return conform.with_news_calendar(conform.valid_news(news_rows(bronze_live, headlines)))


def silver_news(bronze_live: DataFrame, headlines: DataFrame | None,
                keys: Sequence[str] = ("news_id",)) -> DataFrame:
    """One row per article id (or per ``keys``), every id-less row kept.

    ``headlines`` is the cleaned archive; pass None for the live part only.
    """
    valid = valid_news(bronze_live, headlines)
    return dedupe_news(valid, SILVER_NEWS_COLUMNS, keys).select(*SILVER_NEWS_COLUMNS)


# ---------------------------------------------------------------- gold

def stock_analytics(stocks: DataFrame) -> DataFrame:
    """Daily price metrics per bar; a projection with no shuffle."""
    o, c = F.col("open_price"), F.col("close_price")
    return stocks.select(
        "ticker", "event_time", "open_price", "close_price", "high_price", "low_price",
        "volume",
        price_change(o, c).alias("price_change"),
        price_change_percent(o, c).alias("price_change_percent"),
        trading_range(F.col("high_price"), F.col("low_price")).alias("trading_range"),
        day_status(o, c).alias("day_status"),
        "year", "month").select(*STOCK_ANALYTICS_COLUMNS)


def market_events(stocks: DataFrame, news: DataFrame) -> DataFrame:
    """Bars joined with same-day news of their ticker, with price moves."""
    o, c = F.col("open_price"), F.col("close_price")
    bars = stocks.select(
        "ticker", "event_date", "event_time", "open_price", "close_price", "high_price",
        "low_price", "volume", "year", "month",
        price_change(o, c).alias("price_change"),
        price_change_percent(o, c).alias("price_change_percent"))
    articles = news.select("ticker", utc_date(F.col("event_time")).alias("event_date"),
                           *NEWS_ARTICLE_COLUMNS)
    joined = join_same_day(bars, articles, ["ticker", "event_date"], NEWS_ARTICLE_COLUMNS)
    return joined.select(*MARKET_EVENTS_COLUMNS)


def news_analytics(news: DataFrame) -> DataFrame:
    """Per ticker and UTC day: rows and exact distinct non-NULL providers."""
    daily = (news.select("ticker", utc_date(F.col("event_time")).alias("event_date"),
                         "provider")
             .groupBy("ticker", "event_date")
             .agg(F.count(F.lit(1)).alias("news_count"),
                  F.count_distinct("provider").alias("unique_providers")))
    return daily.withColumns(
        {k: v for k, v in calendar_parts(F.col("event_date")).items() if k != "day"}
    ).select(*NEWS_ANALYTICS_COLUMNS)
