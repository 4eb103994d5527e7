"""Jobs that persist the layers of a lake folder, and the daily refresh.

A lake is one root folder:

    bronze/stocks/date=<run date>/      quote snapshots, one folder per run date
    bronze/news/date=<run date>/        live news snapshots
    bronze/headlines/                   stamped archive
    clean/headlines/                    cleaned archive (title, date, stock)
    silver/stocks/year=/month=/         one bar per ticker and day
    silver/news/year=/month=/           one row per article id
    gold/market_events/year=/month=/
    gold/stock_analytics/year=/month=/
    gold/news_analytics/year=/month=/   at most four files per month folder

Each job reads its inputs only from committed folders (``read_committed``), and
writes with overwrite semantics, so rerunning a stopped refresh replaces any
half-written output and leaves every table as one clean run would.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import conform
from tickerlake.operators.dedupe import dedupe_news
from tickerlake.plans import incremental, layers
from tickerlake.schemas import (
    MARKET_EVENTS, NEWS_ANALYTICS, SILVER_NEWS, SILVER_STOCKS, STOCK_ANALYTICS, struct_of,
)
from tickerlake.sources import months, parse_keyed_quotes, scan_headlines_csv, sinks


BRONZE_STOCKS_SCHEMA = struct_of(
    "run_date string, landed_at timestamp, open double, high double, low double, "
    "close double, volume double, dividends double, stock_splits double, ticker string, "
    "extracted_date string, ingestion_timestamp timestamp, source_system string, "
    "date string")
BRONZE_NEWS_SCHEMA = struct_of(
    "scraped_date string, landed_at timestamp, stock string, news_id string, "
    "title string, summary string, pub_date string, provider string, "
    "provider_publish_time string, canonical_url string, thumbnail string, "
    "language string, region string, ingestion_timestamp timestamp, "
    "source_system string, date string")
CLEAN_HEADLINES_SCHEMA = struct_of("title string, date string, stock string")
BRONZE_HEADLINES_SCHEMA = struct_of(
    "title string, date string, stock string, ingestion_timestamp timestamp, "
    "source_system string")


# Keys after (year, month) by which layer rows are clustered before writing.
STOCK_CLUSTER = ("ticker", "event_date")
NEWS_CLUSTER = ("ticker", "event_time")
EVENT_CLUSTER = ("ticker", "event_time")


class Lake:
    """Folder layout of one lake root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def raw_quotes(self) -> str:
        return self.path("raw/stocks")

    @property
    def raw_news(self) -> str:
        return self.path("raw/news")

    @property
    def bronze_stocks(self) -> str:
        return self.path("bronze/stocks")

    @property
    def bronze_news(self) -> str:
        return self.path("bronze/news")

    @property
    def bronze_headlines(self) -> str:
        return self.path("bronze/headlines")

    @property
    def clean_headlines(self) -> str:
        return self.path("clean/headlines")

    @property
    def silver_stocks(self) -> str:
        return self.path("silver/stocks")

    @property
    def silver_news(self) -> str:
        return self.path("silver/news")

    @property
    def market_events(self) -> str:
        return self.path("gold/market_events")

    @property
    def stock_analytics(self) -> str:
        return self.path("gold/stock_analytics")

    @property
    def news_analytics(self) -> str:
        return self.path("gold/news_analytics")


# ---------------------------------------------------------------- readers

def read_bronze_stocks(spark: SparkSession, lake: Lake) -> DataFrame:
    return sinks.read_committed(spark, lake.bronze_stocks, BRONZE_STOCKS_SCHEMA,
                                require_marker=False)


def read_bronze_news(spark: SparkSession, lake: Lake) -> DataFrame:
    return sinks.read_committed(spark, lake.bronze_news, BRONZE_NEWS_SCHEMA,
                                require_marker=False)


def read_clean_headlines(spark: SparkSession, lake: Lake) -> DataFrame:
    return sinks.read_committed(spark, lake.clean_headlines, CLEAN_HEADLINES_SCHEMA)


def read_silver_stocks(spark: SparkSession, lake: Lake) -> DataFrame:
    return months.read_table(spark, lake.silver_stocks, SILVER_STOCKS)


def read_silver_news(spark: SparkSession, lake: Lake) -> DataFrame:
    return months.read_table(spark, lake.silver_news, SILVER_NEWS)


def read_market_events(spark: SparkSession, lake: Lake) -> DataFrame:
    return months.read_table(spark, lake.market_events, MARKET_EVENTS)


def read_stock_analytics(spark: SparkSession, lake: Lake) -> DataFrame:
    return months.read_table(spark, lake.stock_analytics, STOCK_ANALYTICS)


def read_news_analytics(spark: SparkSession, lake: Lake) -> DataFrame:
    return months.read_table(spark, lake.news_analytics, NEWS_ANALYTICS)


# ---------------------------------------------------------------- writers

def write_bronze_stocks(quote_landings: DataFrame, lake: Lake) -> None:
    """Snapshot the current landing of each run date in ``quote_landings``."""
    sinks.write_snapshots(layers.bronze_stocks(quote_landings), lake.bronze_stocks, "date")


def write_bronze_news(news_landings: DataFrame, lake: Lake) -> None:
    """Snapshot the current live news landing of each run date in ``news_landings``."""
    sinks.write_snapshots(layers.bronze_news(news_landings), lake.bronze_news, "date")


def import_headlines(spark: SparkSession, csv_path: str, root: str) -> DataFrame:
    """Import the headline export (CSV) as a typed raw table at ``root``, replacing it.

    Header names count after trimming and lower-casing; the first column, without a name,
    is the row number. Only an empty field is NULL; all other text stays as it is. A
    missing export raises an error.
    """
    rows = conform.normalize_headers(scan_headlines_csv(spark, csv_path))
    rows = rows.select(F.col(rows.columns[0]).cast("bigint").alias("row_no"), "title", "date", "stock")
    return sinks.materialize(spark, rows, root)


def backfill_keyed_quotes(spark: SparkSession, root: str, quote_landings: DataFrame,
                          keyed_files: DataFrame) -> DataFrame:
    """Stamp the bars of keyed quote files as bronze, and rebuild silver prices with them.

    Every file counts, whatever else was landed for its run date.
    """
    lake = Lake(root)
    keyed = parse_keyed_quotes(keyed_files).drop("file_id")
    stamped = conform.stamp_lineage(keyed, conform.LIVE_SOURCE, F.col("landed_at"))
    bronze = sinks.materialize(spark, stamped, lake.path("bronze/keyed_stocks"))
    landed = layers.bronze_stocks(quote_landings).select(*bronze.columns)
    write_months(spark, layers.silver_stocks(landed.unionByName(bronze)), lake.silver_stocks, STOCK_CLUSTER)
    return read_silver_stocks(spark, lake)


def write_clean_headlines(archive: DataFrame, lake: Lake) -> None:
    """Clean the headline archive into one Parquet table, replacing it."""
    sinks.write_parquet(conform.clean_headlines(archive), lake.clean_headlines)


def write_bronze_headlines(spark: SparkSession, lake: Lake,
                           ingested_at: dt.datetime = conform.ARCHIVE_INGESTED_AT) -> None:
    """Stamp the cleaned archive as its own bronze table, replacing it."""
    headlines = read_clean_headlines(spark, lake)
    sinks.write_parquet(layers.bronze_headlines(headlines, ingested_at), lake.bronze_headlines)


def write_months(spark: SparkSession, rows: DataFrame, root: str, cluster_by: tuple[str, ...],
                 ) -> None:
    """Replace a whole year/month table of the lake."""
    sinks.write_partitioned(rows, root, cluster_by)
    months.forget_months(spark, root)


def write_silver_stocks(spark: SparkSession, lake: Lake, drop_nan: bool = False) -> None:
    """Rebuild silver prices from every bronze snapshot."""
    write_months(spark, layers.silver_stocks(read_bronze_stocks(spark, lake), drop_nan),
                 lake.silver_stocks, STOCK_CLUSTER)


def silver_news_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    """Silver news of every live snapshot and the stamped archive, as it is stored.

    Rows keep their run date, by which a daily run replaces those without an id.
    """
    live = incremental.live_valid_news(read_bronze_news(spark, lake))
    archive = incremental.archive_valid_news(
        sinks.read_committed(spark, lake.bronze_headlines, BRONZE_HEADLINES_SCHEMA))
    return dedupe_news(archive.unionByName(live), incremental.NEWS_STORED.names)


def write_silver_news(spark: SparkSession, lake: Lake) -> None:
    """Rebuild silver news from every live snapshot and the stamped archive."""
    write_months(spark, silver_news_rows(spark, lake), lake.silver_news, NEWS_CLUSTER)


def write_news_analytics(spark: SparkSession, rows: DataFrame, lake: Lake) -> None:
    sinks.write_compacted(rows, lake.news_analytics, max_files=4)
    months.forget_months(spark, lake.news_analytics)


def write_gold(spark: SparkSession, lake: Lake) -> None:
    """Rebuild the three gold tables from silver."""
    stocks = read_silver_stocks(spark, lake)
    news = read_silver_news(spark, lake)
    writes = [
        lambda: write_months(spark, layers.market_events(stocks, news), lake.market_events,
                             EVENT_CLUSTER),
        lambda: write_months(spark, layers.stock_analytics(stocks), lake.stock_analytics,
                             EVENT_CLUSTER),
        lambda: write_news_analytics(spark, layers.news_analytics(news), lake),
    ]
    # The three tables depend only on silver, so they are written concurrently.
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for done in [pool.submit(write) for write in writes]:
            done.result()


def build_gold(spark: SparkSession, root: str, quote_landings: DataFrame,
               news_landings: DataFrame, headline_archive: DataFrame) -> Lake:
    """Write silver and gold tables straight from the landed feeds.

    The bronze selection (current landing per run date) runs inside the
    silver plans instead of being stored per run date; used when only the
    published layers are needed.
    """
    lake = Lake(root)
    stocks = layers.silver_stocks(layers.bronze_stocks(quote_landings))
    news = layers.silver_news(layers.bronze_news(news_landings),
                              conform.clean_headlines(headline_archive))
    write_months(spark, stocks, lake.silver_stocks, STOCK_CLUSTER)
    write_months(spark, news, lake.silver_news, NEWS_CLUSTER)
    write_gold(spark, lake)
    return lake


def backfill_headline_archive(spark: SparkSession, root: str, archive: DataFrame,
                              news_landings: DataFrame,
                              ingested_at: dt.datetime = conform.ARCHIVE_INGESTED_AT,
                              ) -> DataFrame:
    """Load the historical archive by hand and rebuild silver news with it.

    Cleans the archive (replacing the cleaned table), stamps it as its own
    bronze table (replacing it), then rebuilds silver news from the stamped
    archive and the current live landings. Every step replaces its output, so
    running the backfill twice gives the same tables.
    """
    lake = Lake(root)
    write_clean_headlines(archive, lake)
    write_bronze_headlines(spark, lake, ingested_at)
    stamped = sinks.read_committed(spark, lake.bronze_headlines, BRONZE_HEADLINES_SCHEMA)
    write_months(spark, layers.silver_news(layers.bronze_news(news_landings), stamped),
                 lake.silver_news, NEWS_CLUSTER)
    return read_silver_news(spark, lake)


def refresh_all(spark: SparkSession, root: str, quote_landings: DataFrame,
                news_landings: DataFrame, headline_archive: DataFrame,
                archive_ingested_at: dt.datetime = conform.ARCHIVE_INGESTED_AT) -> DataFrame:
    """Take the landed feeds through bronze and silver to the three gold tables.

    Rebuilds every table from all landings; ``daily.refresh_run_date`` adds a single
    day. Ingestion times come from the landing times in the data, never from the clock.
    Returns one row per written table with the rows it holds.
    """
    lake = Lake(root)

    def stock_branch() -> None:
        write_bronze_stocks(quote_landings, lake)
        write_silver_stocks(spark, lake)

    def news_branch() -> None:
        write_bronze_news(news_landings, lake)
        write_clean_headlines(headline_archive, lake)
        write_bronze_headlines(spark, lake, archive_ingested_at)
        write_silver_news(spark, lake)

    # The two branches share nothing until the join, so their jobs are
    # submitted from two threads and interleave on the cluster.
    with ThreadPoolExecutor(max_workers=2) as pool:
        for branch in [pool.submit(stock_branch), pool.submit(news_branch)]:
            branch.result()
    write_gold(spark, lake)
    return refresh_report(spark, lake)


def read_bronze_headlines(spark: SparkSession, lake: Lake) -> DataFrame:
    return sinks.read_committed(spark, lake.bronze_headlines, BRONZE_HEADLINES_SCHEMA)


REFRESH_TABLES = {
    "bronze_stocks": read_bronze_stocks, "bronze_news": read_bronze_news,
    "bronze_headlines": read_bronze_headlines, "silver_stocks": read_silver_stocks,
    "silver_news": read_silver_news, "market_events": read_market_events,
    "stock_analytics": read_stock_analytics, "news_analytics": read_news_analytics,
}


def refresh_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """(table_name, row_count) for every table of the refresh (no column is read)."""
    rows = [(name, read(spark, lake).count()) for name, read in REFRESH_TABLES.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
