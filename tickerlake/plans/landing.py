"""Named queries that land raw fetch responses as daily feed files.

Landings are JSON Lines, one folder per run date (``date=<run date>``); a
rerun of a run date replaces that folder only. JSON Lines keep the landing
splittable across tasks, unlike one indented array per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import payloads
from tickerlake.plans import jobs
from tickerlake.schemas import LANDED_NEWS, LANDED_NEWS_COLUMNS, LANDED_QUOTE
from tickerlake.session import work_folder
from tickerlake.sources import Feeds, parse_keyed_quotes, scan_json_history, sinks

LANDED_QUOTE_COLUMNS = [f.name for f in LANDED_QUOTE.fields]


def land_quotes(spark: SparkSession, history: DataFrame, watchlist: DataFrame, root: str,
                ) -> DataFrame:
    """Land the newest bar per run date and watched ticker; returns the landing."""
    sinks.land_json(payloads.land_latest_bars(history, watchlist), root, "run_date")
    return scan_json_history(spark, root, LANDED_QUOTE).select(*LANDED_QUOTE_COLUMNS)


def land_news(spark: SparkSession, responses: DataFrame, root: str, quarantine_root: str,
              ) -> DataFrame:
    """Land the articles of valid responses and quarantine the rest.

    Bodies are parsed once, into a folder beside the quarantine.
    """
    judged = sinks.materialize(spark, payloads.parse_envelopes(responses),
                               f"{quarantine_root}_judged")
    sinks.write_parquet(payloads.quarantined_payloads(judged), quarantine_root)
    sinks.land_json(payloads.flatten_articles(judged), root, "scraped_date")
    return scan_json_history(spark, root, LANDED_NEWS).select(*LANDED_NEWS_COLUMNS)


def refresh_from_fetches(spark: SparkSession, root: str, history: DataFrame, watchlist: DataFrame,
                         responses: DataFrame, headline_archive: DataFrame) -> DataFrame:
    """Take fetched price histories and raw news responses through all layers of a lake.

    Each run date is landed once; of two run dates the greater counts as landed later.
    Returns the market events.
    """
    lake = jobs.Lake(root)
    landed_at = F.to_timestamp("run_date")
    quotes = land_quotes(spark, history, watchlist, lake.raw_quotes)
    news = land_news(spark, responses, lake.raw_news, lake.path("quarantine/news_payloads"))
    jobs.refresh_all(spark, root, quotes.withColumn("landed_at", landed_at),
                     news.withColumn("landed_at", F.to_timestamp("scraped_date")), headline_archive)
    return jobs.read_market_events(spark, lake)


def fetch_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """The market events that follow from the fetched responses and the headline archive."""
    feeds = Feeds(spark, folder)
    return refresh_from_fetches(spark, work_folder(spark, "fetch_to_gold"), feeds.price_history,
                                feeds.watchlist, feeds.news_payloads, feeds.headline_archive)


def land_live_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Each fetch's newest bar per watched ticker, landed per run date."""
    feeds = Feeds(spark, folder)
    return land_quotes(spark, feeds.price_history, feeds.watchlist,
                       f"{work_folder(spark, 'landing')}/raw/stocks")


def land_live_news(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened articles of every valid news response, landed per run date."""
    root = work_folder(spark, "landing")
    return land_news(spark, Feeds(spark, folder).news_payloads, f"{root}/raw/news",
                     f"{root}/quarantine/news_payloads")


def quarantine_news_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Responses whose body is not a valid envelope, written to a quarantine folder."""
    root = f"{work_folder(spark, 'landing')}/quarantine/news_payloads"
    sinks.write_parquet(payloads.quarantined_payloads(Feeds(spark, folder).news_payloads), root)
    return sinks.read_committed(spark, root)


def read_keyed_quote_files(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed-layout quote files as ordinary quote rows, one per ticker key."""
    files = Feeds(spark, folder).keyed_quote_files.select("file_id", "run_date", "body")
    return parse_keyed_quotes(files).select(
        "file_id", "run_date", "ticker", "open", "high", "low", "close", "volume",
        "dividends", "stock_splits", F.col("extracted_date"))
