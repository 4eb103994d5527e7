"""Conformance: renaming, typing, lineage stamps and validity checks.

Quotes and news are normalised into the silver column layouts here, before
any deduplication, and the validity rules are written once as ordered
(reason, condition) lists so that the silver filters and the quarantine
tables can never disagree.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions import (
    calendar_parts, day_start, normalize_ticker, parse_instant, trim_spaces, utc_date,
    utc_day_text,
)
from tickerlake.schemas import SILVER_NEWS_COLUMNS, SILVER_STOCKS_COLUMNS

LIVE_SOURCE = "Yahoo"
ARCHIVE_SOURCE = "Kaggle"
# Ingestion time stamped on the historical archive when it was loaded.
ARCHIVE_INGESTED_AT = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)

NEWS_TEXT_COLUMNS = ["title", "summary", "provider", "news_id", "canonical_url", "thumbnail"]
QUOTE_PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def project_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep an ordered column list; a missing column raises."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns present in ``mapping``."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def stamp_lineage(df: DataFrame, source: str, ingested_at: Column | dt.datetime | None = None,
                  ) -> DataFrame:
    """Add ``ingestion_timestamp`` and ``source_system``."""
    if ingested_at is None:
        stamp = F.current_timestamp()
    elif isinstance(ingested_at, Column):
        stamp = ingested_at
    else:
        stamp = F.lit(ingested_at).cast("timestamp")
    return df.withColumns({"ingestion_timestamp": stamp,
                           "source_system": F.lit(source)})


def align_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given types (e.g. before a union)."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in df.columns})


def pad_missing_columns(df: DataFrame, names: Sequence[str], type_name: str = "string") -> DataFrame:
    """Add the named columns as typed NULLs where absent."""
    return df.withColumns({c: F.lit(None).cast(type_name) for c in names if c not in df.columns})


# ---------------------------------------------------------------- quotes

def quote_reasons(ticker: Column, event_time: Column, prices: Mapping[str, Column]
                  ) -> list[tuple[str, Column]]:
    """Ordered (reason, failed) checks for a quote row. NaN counts as present."""
    checks = [("ticker", ticker.isNull() | (ticker == "")),
              ("event_time", event_time.isNull())]
    checks += [(name, value.isNull()) for name, value in prices.items()]
    return checks


def first_reason(checks: Sequence[tuple[str, Column]]) -> Column:
    """The first failing check's reason, or NULL when the row is valid."""
    expr = None
    for reason, failed in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def normalize_quotes(landed: DataFrame, source: str = LIVE_SOURCE,
                     time_col: str = "landed_at") -> DataFrame:
    """Landed quote rows to the silver price columns, before validation."""
    event_time = parse_instant(F.col("extracted_date"))
    event_date = utc_date(F.col("event_time"))
    return (landed.select(
                normalize_ticker(F.col("ticker")).alias("ticker"),
                event_time.alias("event_time"),
                F.col("open").alias("open_price"), F.col("high").alias("high_price"),
                F.col("low").alias("low_price"), F.col("close").alias("close_price"),
                "volume", "dividends", "stock_splits",
                F.col(time_col).alias("ingestion_timestamp"),
                F.lit(source).alias("source_system"),
                *[c for c in ("run_date",) if c in landed.columns])
            .withColumn("event_date", event_date)
            .withColumns(calendar_parts(F.col("event_date"))))


def valid_quotes(quotes: DataFrame, drop_nan: bool = False) -> DataFrame:
    """Keep normalised quotes with ticker, time, four prices and volume present.

    With ``drop_nan`` a NaN price or volume is treated as missing too.
    """
    prices = {c: F.col(c) for c in
              ["open_price", "high_price", "low_price", "close_price", "volume"]}
    checks = quote_reasons(F.col("ticker"), F.col("event_time"), prices)
    if drop_nan:
        checks += [(f"{c}_nan", F.isnan(v)) for c, v in prices.items()]
    keep = None
    for _, failed in checks:
        keep = ~failed if keep is None else keep & ~failed
    return quotes.where(keep)


def rejected_quote_rows(landed: DataFrame) -> DataFrame:
    """Current-landing quote rows that fail validation, with the first reason."""
    ticker = normalize_ticker(F.col("ticker"))
    prices = {c: F.col(c) for c in QUOTE_PRICE_COLUMNS}
    reason = first_reason(quote_reasons(ticker, parse_instant(F.col("extracted_date")), prices))
    return (landed.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("run_date", "landed_at", "ticker", "extracted_date", "reason"))


# ---------------------------------------------------------------- news

def clean_headlines(archive: DataFrame) -> DataFrame:
    """Archive rows to (title, UTC day, stock): the date must parse and the
    stock be present; a NULL title is kept and text is copied unchanged."""
    archive = normalize_headers(archive)
    day = utc_day_text(F.col("date"))
    return (archive.select("title", day.alias("date"), "stock")
            .where(F.col("date").isNotNull()
                   & F.col("stock").isNotNull() & (F.col("stock") != "")))


def live_news_rows(landed: DataFrame, time_col: str = "landed_at",
                   keep: Sequence[str] = ()) -> DataFrame:
    """Current-landing live news to silver columns (before validation);
    ``keep`` names landing columns to carry along unchanged."""
    return landed.select(
        normalize_ticker(F.col("stock")).alias("ticker"),
        *[trim_spaces(F.col(c)).alias(c) for c in NEWS_TEXT_COLUMNS],
        parse_instant(F.col("pub_date")).alias("event_time"),
        F.lit(LIVE_SOURCE).alias("source_system"),
        F.col(time_col).alias("ingestion_timestamp"),
        *keep)


def archive_news_rows(headlines: DataFrame,
                      ingested_at: dt.datetime = ARCHIVE_INGESTED_AT) -> DataFrame:
    """Cleaned archive rows to silver columns (before validation).

    A stamped (bronze) archive keeps its own ``ingestion_timestamp``; an
    unstamped one gets ``ingested_at``.
    """
    padded = pad_missing_columns(headlines, ["summary", "provider", "news_id",
                                             "canonical_url", "thumbnail"])
    stamp = (F.col("ingestion_timestamp") if "ingestion_timestamp" in headlines.columns
             else F.lit(ingested_at).cast("timestamp"))
    return padded.select(
        normalize_ticker(F.col("stock")).alias("ticker"),
        *[trim_spaces(F.col(c)).alias(c) for c in NEWS_TEXT_COLUMNS],
        day_start(F.col("date")).alias("event_time"),
        F.lit(ARCHIVE_SOURCE).alias("source_system"),
        stamp.alias("ingestion_timestamp"))


def news_reasons(ticker: Column, title: Column, event_time: Column) -> list[tuple[str, Column]]:
    """Ordered (reason, failed) checks for a news row; a blank title passes."""
    return [("ticker", ticker.isNull()), ("title", title.isNull()),
            ("event_time", event_time.isNull())]


def valid_news(news: DataFrame) -> DataFrame:
    """Keep news rows with ticker, title and event time present."""
    return news.where(F.col("ticker").isNotNull() & F.col("title").isNotNull()
                      & F.col("event_time").isNotNull())


def with_news_calendar(news: DataFrame) -> DataFrame:
    """Add year, month, day of the UTC event time, in silver column order."""
    parts = calendar_parts(utc_date(F.col("event_time")))
    return news.withColumns(parts).select(*SILVER_NEWS_COLUMNS)


def union_news(historical: DataFrame, live: DataFrame) -> DataFrame:
    """Append the archive and the live feed by column name, keeping repeats."""
    return historical.unionByName(live)


def rejected_news_rows(live_landed: DataFrame, headlines: DataFrame) -> DataFrame:
    """Live and archive news rows that fail validation, with the first reason."""
    live = live_landed.select(
        F.lit(LIVE_SOURCE).alias("source_system"), F.col("stock").alias("ticker"),
        "title", F.col("pub_date").alias("raw_time"),
        parse_instant(F.col("pub_date")).alias("_time"))
    archive = headlines.select(
        F.lit(ARCHIVE_SOURCE).alias("source_system"), F.col("stock").alias("ticker"),
        "title", F.col("date").alias("raw_time"),
        day_start(F.col("date")).alias("_time"))
    both = live.unionByName(archive)
    reason = first_reason(news_reasons(normalize_ticker(F.col("ticker")), F.col("title"),
                                       F.col("_time")))
    return (both.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("source_system", "ticker", "title", "raw_time", "reason"))

