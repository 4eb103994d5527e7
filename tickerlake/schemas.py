"""Declared schemas of the input feeds and column layouts of the layers.

Inputs are always read with these schemas, never inferred: inference costs an
extra pass over the data and silently changes types when a feed drifts.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, DataType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

_SIMPLE_TYPES = {
    "string": StringType(), "double": DoubleType(), "bigint": LongType(),
    "timestamp": TimestampType(), "date": DateType(), "int": IntegerType(),
}


def struct_of(spec: str, **nested: DataType) -> StructType:
    """A schema from ``"name type, ..."``; a type not in the simple list is
    looked up in ``nested`` by the field's name."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.strip().rsplit(" ", 1)
        name = name.strip("`")
        data_type = nested[name] if type_name == "nested" else _SIMPLE_TYPES[type_name]
        fields.append(StructField(name, data_type))
    return StructType(fields)


# Input feeds, as landed.
WATCHLIST = struct_of(
    "ticker string, company string, exchange string, currency string, tz string, "
    "added_on date, removed_on date, note string")

PRICE_HISTORY = struct_of(
    "run_date string, ticker string, bar_time timestamp, tz string, open double, "
    "high double, low double, close double, volume double, dividends double, "
    "stock_splits double")

QUOTE_LANDINGS = struct_of(
    "run_date string, landed_at timestamp, open double, high double, low double, "
    "close double, volume double, dividends double, stock_splits double, "
    "ticker string, extracted_date string")

KEYED_QUOTE_FILES = struct_of(
    "file_id bigint, run_date string, landed_at timestamp, body string")

NEWS_LANDINGS = struct_of(
    "scraped_date string, landed_at timestamp, stock string, news_id string, "
    "title string, summary string, pub_date string, provider string, "
    "provider_publish_time string, canonical_url string, thumbnail string, "
    "language string, region string")

NEWS_PAYLOADS = struct_of(
    "response_id bigint, run_date string, fetched_at timestamp, stock string, body string")

HEADLINE_ARCHIVE = struct_of(
    "row_no bigint, title string, date string, stock string")

INPUT_SCHEMAS = {
    "watchlist": WATCHLIST,
    "price_history": PRICE_HISTORY,
    "quote_landings": QUOTE_LANDINGS,
    "keyed_quote_files": KEYED_QUOTE_FILES,
    "news_landings": NEWS_LANDINGS,
    "news_payloads": NEWS_PAYLOADS,
    "headline_archive": HEADLINE_ARCHIVE,
}

# One landed quote row as written to a JSON landing folder.
LANDED_QUOTE = struct_of(
    "run_date string, ticker string, open double, high double, low double, "
    "close double, volume double, dividends double, stock_splits double, "
    "extracted_date string")

# One flattened article as written to a JSON landing folder: twelve strings.
LANDED_NEWS_COLUMNS = [
    "stock", "news_id", "title", "summary", "pub_date", "provider",
    "provider_publish_time", "canonical_url", "thumbnail", "language", "region",
    "scraped_date",
]
LANDED_NEWS = StructType([StructField(c, StringType()) for c in LANDED_NEWS_COLUMNS])

# One article of a raw news response. providerPublishTime arrives as a number
# or a string; reading it as a string keeps the number's digits as text.
ARTICLE_CONTENT = struct_of(
    "title string, summary string, pubDate string, provider nested, "
    "providerPublishTime string, canonicalUrl nested, thumbnail nested, "
    "language string, region string",
    provider=struct_of("displayName string"),
    canonicalUrl=struct_of("url string"),
    thumbnail=struct_of("originalUrl string"))
NEWS_ARTICLE = struct_of("id string, content nested", content=ARTICLE_CONTENT)
# Articles stay text here, so that one odd article can't spoil its envelope.
NEWS_ENVELOPE = StructType([StructField("articles", ArrayType(StringType()))])

# Keyed quote file: ticker -> quote fields (no ticker inside the value).
KEYED_QUOTE = struct_of(
    "Open double, High double, Low double, Close double, Volume double, "
    "Dividends double, `Stock Splits` double, extracted_date string")

# Column layouts of the layers, in output order.
SILVER_STOCKS_COLUMNS = [
    "ticker", "event_time", "open_price", "high_price", "low_price", "close_price",
    "volume", "dividends", "stock_splits", "ingestion_timestamp", "source_system",
    "event_date", "year", "month", "day",
]
SILVER_NEWS_COLUMNS = [
    "ticker", "title", "summary", "event_time", "provider", "news_id",
    "canonical_url", "thumbnail", "source_system", "ingestion_timestamp",
    "year", "month", "day",
]
MARKET_EVENTS_COLUMNS = [
    "ticker", "event_time", "open_price", "close_price", "high_price", "low_price",
    "volume", "title", "summary", "provider", "news_id", "canonical_url", "year",
    "month", "price_change", "price_change_percent",
]
STOCK_ANALYTICS_COLUMNS = [
    "ticker", "event_time", "open_price", "close_price", "high_price", "low_price",
    "volume", "price_change", "price_change_percent", "trading_range", "day_status",
    "year", "month",
]
NEWS_ANALYTICS_COLUMNS = [
    "ticker", "event_date", "news_count", "unique_providers", "year", "month",
]


SILVER_NEWS = struct_of(
    "ticker string, title string, summary string, event_time timestamp, provider string, "
    "news_id string, canonical_url string, thumbnail string, source_system string, "
    "ingestion_timestamp timestamp, year int, month int, day int")
SILVER_STOCKS = struct_of(
    "ticker string, event_time timestamp, open_price double, high_price double, "
    "low_price double, close_price double, volume double, dividends double, "
    "stock_splits double, ingestion_timestamp timestamp, source_system string, "
    "event_date date, year int, month int, day int")
MARKET_EVENTS = struct_of(
    "ticker string, event_time timestamp, open_price double, close_price double, "
    "high_price double, low_price double, volume double, title string, summary string, "
    "provider string, news_id string, canonical_url string, year int, month int, "
    "price_change double, price_change_percent double")
STOCK_ANALYTICS = struct_of(
    "ticker string, event_time timestamp, open_price double, close_price double, "
    "high_price double, low_price double, volume double, price_change double, "
    "price_change_percent double, trading_range double, day_status string, year int, month int")
NEWS_ANALYTICS = struct_of(
    "ticker string, event_date date, news_count bigint, unique_providers bigint, "
    "year int, month int")
