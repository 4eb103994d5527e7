"""Incremental maintenance of the silver tables: merge a run date's landing in place.

A merge folds the validated rows of one run date into the stored table and writes each
year/month partition that it changes once (see ``sources.months``):

* prices: a row replaces the stored bar of its (ticker, event_date) only if it
  wins under the keep-latest rule (later ingestion, then the tie order);
* news: a row with an article id replaces the stored row of that id if it
  wins; id-less rows of a run date are replaced as a set, so merging a run
  date again never appends them twice. A stored index from article id to month
  tells which months hold the ids of a merge; no other month is read.

Keep-latest is associative and commutative, so merging run dates in any order gives the
same table as a full rebuild, and a merge that was stopped can be repeated.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickerlake.functions import calendar_parts, utc_date
from tickerlake.operators import conform
from tickerlake.operators.dedupe import dedupe_news, dedupe_quotes
from tickerlake.plans import layers
from tickerlake.schemas import SILVER_NEWS, SILVER_STOCKS
from tickerlake.session import work_folder
from tickerlake.sources import Feeds, sinks
from tickerlake.sources.months import MonthTable

RUN_DATE = "run_date"
NEWS_STORED = StructType([*SILVER_NEWS, StructField(RUN_DATE, StringType())])
INDEX_COLUMNS = ["news_id", RUN_DATE, "year", "month"]
INDEX_PARTS = 20  # parts of the article index that are kept before they become one

Month = tuple[int, int]


def months_of(df: DataFrame) -> set[Month]:
    """The distinct months of ``df``: at most one row per calendar month."""
    return {(r[0], r[1]) for r in df.select("year", "month").distinct().collect()}


def merge_quotes(table: MonthTable, incoming: DataFrame, months: set[Month] | None = None,
                 ) -> set[Month]:
    """Merge validated silver-price rows; returns the months written.

    ``months`` are those of ``incoming``, if the caller knows them.
    """
    months = months_of(incoming) if months is None else months
    if months:
        columns = table.schema.names
        rows = table.read(months).unionByName(incoming.select(*columns))
        table.replace(dedupe_quotes(rows, columns), months)
    return months


def _index_entries(rows: DataFrame) -> DataFrame:
    """(news_id, NULL) or, for rows without an id, (NULL, run date), and the month."""
    named = F.when(F.col("news_id").isNull(), F.col(RUN_DATE)).alias(RUN_DATE)
    entries = rows.select("news_id", named, "year", "month").distinct()
    return entries.where(F.col("news_id").isNotNull() | F.col(RUN_DATE).isNotNull())


def _write_index(table: MonthTable, entries: DataFrame) -> str:
    folder = f"{table.root}_versions/index-{uuid.uuid4().hex}"
    entries.write.parquet(folder)
    return folder


def _read_index(table: MonthTable, parts: list[str]) -> DataFrame:
    schema = StructType([NEWS_STORED[c] for c in INDEX_COLUMNS])
    return table.spark.read.schema(schema).parquet(*parts)


def _article_index(table: MonthTable) -> list[str]:
    """The parts of the table's index; written from the table if it has none.

    An entry may outlive its row; then a month is read in vain, but none is missed.
    """
    parts = table.notes.get("index")
    if parts is None:
        return [_write_index(table, _index_entries(table.read()))]
    if len(parts) > INDEX_PARTS:
        return [_write_index(table, _read_index(table, parts).distinct())]
    return parts


def merge_news(table: MonthTable, incoming: DataFrame, *run_dates: str) -> set[Month]:
    """Merge the validated live news of ``run_dates``; returns the months written."""
    incoming = incoming.select(*NEWS_STORED.names)
    parts = _article_index(table)
    index, entries = _read_index(table, parts), _index_entries(incoming)
    held = index.join(entries.select("news_id").distinct(), "news_id", "left_semi").select("year", "month")
    months = months_of(held.unionByName(index.where(F.col(RUN_DATE).isin(*run_dates)).select("year", "month"))
                       .unionByName(entries.select("year", "month")))
    if months:
        replaced = F.col("news_id").isNull() & F.coalesce(F.col(RUN_DATE).isin(*run_dates), F.lit(False))
        rows = table.read(months).where(~replaced).unionByName(incoming)
        added = _write_index(table, entries)
        table.replace(dedupe_news(rows, NEWS_STORED.names), months, index=[*parts, added])
    return months


def live_valid_news(bronze: DataFrame) -> DataFrame:
    """Validated news of stamped landings, with their run date."""
    rows = conform.valid_news(conform.live_news_rows(bronze, "ingestion_timestamp",
                                                     keep=("scraped_date",)))
    return (rows.withColumns(calendar_parts(utc_date(F.col("event_time"))))
            .withColumnRenamed("scraped_date", RUN_DATE)
            .select(*NEWS_STORED.names))


def archive_valid_news(headlines: DataFrame) -> DataFrame:
    """Validated rows of the cleaned archive, as they are stored: without a run date."""
    rows = conform.with_news_calendar(conform.valid_news(conform.archive_news_rows(headlines)))
    return rows.withColumn(RUN_DATE, F.lit(None).cast("string"))


def _by_run_date(spark: SparkSession, valid: DataFrame, root: str,
                 ) -> tuple[DataFrame, dict[str, set[Month]]]:
    """``valid`` stored so that a run date is read alone, and the months of each run date."""
    stored = sinks.materialize(spark, valid.hint("rebalance", RUN_DATE).sortWithinPartitions(RUN_DATE),
                               f"{root}_incoming")
    months = defaultdict(set)
    for run_date, year, month in stored.select(RUN_DATE, "year", "month").distinct().collect():
        months[run_date].add((year, month))
    return stored, dict(sorted(months.items()))


def upsert_quotes(spark: SparkSession, root: str, quote_landings: DataFrame,
                  run_dates_per_merge: int = 1) -> DataFrame:
    """Merge every run date's current landing, in ascending order."""
    valid = layers.valid_quotes(layers.bronze_stocks(quote_landings))
    stored, run_dates = _by_run_date(spark, valid, root)
    table = MonthTable(spark, root, SILVER_STOCKS)
    for group in batched(run_dates, run_dates_per_merge):
        merge_quotes(table, stored.where(F.col(RUN_DATE).isin(*group)),
                     set().union(*map(run_dates.get, group)))
    return table.read()


def upsert_news(spark: SparkSession, root: str, news_landings: DataFrame,
                headlines: DataFrame, run_dates_per_merge: int = 1) -> DataFrame:
    """Start from the archive rows, then merge each live run date in ascending order."""
    sinks.write_partitioned(archive_valid_news(headlines), root)
    stored, run_dates = _by_run_date(spark, live_valid_news(layers.bronze_news(news_landings)), root)
    table = MonthTable(spark, root, NEWS_STORED)
    for group in batched(run_dates, run_dates_per_merge):
        merge_news(table, stored.where(F.col(RUN_DATE).isin(*group)), *group)
    return table.read().select(*SILVER_NEWS.names)


# Run dates that the whole-history queries below fold into one merge. The table is the
# same with one run date each; years of landings only take many times as long.
RUN_DATES_PER_MERGE = 31


def upsert_silver_stocks(spark: SparkSession, folder: str) -> DataFrame:
    """Silver prices maintained by merging run dates into a stored table."""
    root = f"{work_folder(spark, 'upsert_silver_stocks')}/silver/stocks"
    return upsert_quotes(spark, root, Feeds(spark, folder).quote_landings, RUN_DATES_PER_MERGE)


def upsert_silver_news(spark: SparkSession, folder: str) -> DataFrame:
    """Silver news maintained by merging live run dates into the archive rows."""
    root = f"{work_folder(spark, 'upsert_silver_news')}/silver/news"
    headlines = conform.clean_headlines(Feeds(spark, folder).headline_archive)
    return upsert_news(spark, root, Feeds(spark, folder).news_landings, headlines,
                       RUN_DATES_PER_MERGE)
