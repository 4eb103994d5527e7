"""Publishing gold folders to serving tables in the Spark catalog.

A load reads only the ``*.parquet`` files of a gold folder (partition values
``year`` and ``month`` come from folder names), matches columns to the serving
table by name regardless of case or order, casts every value to the target
type with ANSI rules, and writes the cast rows to a new folder. Only a complete
load switches the serving table to that folder, so a load that fails at any
point leaves the previous rows in place. A reload replaces the table's rows
(never appends), so publishing twice gives the same counts. Folders of earlier
loads stay until the store's own retention removes them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.plans import jobs, layers
from tickerlake.plans.queries import silver_stocks_plan
from tickerlake.schemas import STOCK_ANALYTICS_COLUMNS
from tickerlake.session import work_folder
from tickerlake.sources import Feeds, sinks

# What identifies a row of each serving table.
SERVING_KEYS = {
    "market_events": ["ticker", "event_time", "news_id"],
    "stock_analytics": ["ticker", "event_time"],
    "news_analytics": ["ticker", "event_date"],
}
REPORT = "published_gold_report"


def create_serving_table(spark: SparkSession, table: str, schema: StructType, location: str,
                         ) -> None:
    """Create an empty Parquet table at ``location`` if it does not exist."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
              f"LOCATION '{location}'")


def publish_gold(spark: SparkSession, lake_root: str, database: str) -> DataFrame:
    """Reload the three serving tables from a lake's gold folders, and report on them.

    The report (see ``serving_report``) stays readable as the table
    ``published_gold_report`` beside them, its part on market events also as the view
    ``market_events_duplicates``.
    """
    lake = jobs.Lake(lake_root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in SERVING_KEYS:
        rows = jobs.REFRESH_TABLES[name](spark, lake)  # also the months of daily runs
        create_serving_table(spark, f"{database}.{name}", rows.schema, f"{lake_root}/serving/{name}")
        sinks.reload_rows(spark, rows, f"{database}.{name}",
                          f"{lake_root}/serving/{name}-{uuid.uuid4().hex}")
    version = f"{lake_root}/serving/{REPORT}-{uuid.uuid4().hex}"
    report = sinks.materialize(spark, serving_report(spark, database), version)
    create_serving_table(spark, f"{database}.{REPORT}", report.schema, version)
    sinks.switch_table(spark, f"{database}.{REPORT}", version)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.market_events_duplicates AS "
              f"SELECT max_duplicates, duplicate_rows, duplicate_groups FROM {database}.{REPORT} "
              "WHERE table_name = 'market_events'")
    return spark.table(f"{database}.{REPORT}")


def serving_report(spark: SparkSession, database: str) -> DataFrame:
    """Rows of each serving table, and how many share their key with others.

    A duplicate group is a key held by several rows; NULL equals NULL. ``duplicate_rows``
    counts those beyond the first of each group. Without groups it is NULL, as is
    ``max_duplicates``, the size of the largest group.
    """
    reports = []
    for name, keys in SERVING_KEYS.items():
        groups = spark.table(f"{database}.{name}").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        repeated = F.when(F.col("n") > 1, F.col("n"))
        reports.append(groups.agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.max(repeated).alias("max_duplicates"), F.sum(repeated - 1).alias("duplicate_rows"),
            F.count(repeated).alias("duplicate_groups")))
    return reduce(DataFrame.unionByName, reports).coalesce(1)


def _gold_lake(spark: SparkSession, folder: str) -> jobs.Lake:
    """A fresh lake with silver and gold built from a folder of feeds."""
    feeds = Feeds(spark, folder)
    return jobs.build_gold(spark, work_folder(spark, "serving"), feeds.quote_landings,
                           feeds.news_landings, feeds.headline_archive)


def _database_name() -> str:
    return f"tickerlake_{uuid.uuid4().hex[:10]}"


def publish_gold_query(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the gold tables of a full refresh; rows per serving table."""
    lake = _gold_lake(spark, folder)
    return publish_gold(spark, lake.root, _database_name()).select("table_name", "row_count")


def published_gold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the gold tables of a full refresh; the stored report on them."""
    return publish_gold(spark, _gold_lake(spark, folder).root, _database_name())


def load_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Append the stock analytics folder into an upper-case, reordered table."""
    root = work_folder(spark, "load_by_name")
    gold = f"{root}/gold/stock_analytics"
    sinks.write_partitioned(layers.stock_analytics(silver_stocks_plan(spark, folder)), gold,
                            jobs.EVENT_CLUSTER)
    gold_schema = sinks.read_partitioned(spark, gold, STOCK_ANALYTICS_COLUMNS).schema
    fields = [("LOAD_NOTE", "string")] + [(f.name.upper(), f.dataType.simpleString())
                                          for f in reversed(gold_schema.fields)]
    database = _database_name()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.stock_analytics"
    columns = ", ".join(f"`{n}` {t}" for n, t in fields)
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{root}/serving'")
    sinks.load_by_name(spark, gold, table, f"{root}/staging")
    return spark.table(table)


def reload_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the news analytics serving table twice; its rows after the second."""
    lake = _gold_lake(spark, folder)
    database = _database_name()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    table = f"{database}.news_analytics"
    schema = sinks.read_committed(spark, lake.news_analytics).schema
    create_serving_table(spark, table, schema, f"{lake.root}/serving/news_analytics")
    for attempt in range(2):
        sinks.reload_table(spark, lake.news_analytics, table,
                           f"{lake.root}/serving/news_analytics-{attempt}")
    return spark.table(table).select("ticker", "event_date", "news_count", "unique_providers",
                                     "year", "month")


def rebuild_month(spark: SparkSession, root: str, stocks_plan: DataFrame, year: int,
                  month: int) -> DataFrame:
    """Recompute one month of stock analytics and replace only that partition.

    A month without bars leaves no partition.
    """
    month_rows = layers.stock_analytics(
        stocks_plan.where((F.col("year") == year) & (F.col("month") == month)))
    sinks.replace_months(spark, root, month_rows, {(year, month)},
                         f"{root}_staging/{year}-{month}")
    return (sinks.read_partitioned(spark, root, STOCK_ANALYTICS_COLUMNS)
            .where((F.col("year") == year) & (F.col("month") == month)))


def rebuild_gold_month(spark: SparkSession, folder: str, year: int = 2026,
                       month: int = 3) -> DataFrame:
    """Rebuild March 2026 of the stored stock analytics table in place."""
    root = work_folder(spark, "rebuild_gold_month")
    sinks.write_partitioned(layers.stock_analytics(silver_stocks_plan(spark, folder)), root,
                            jobs.EVENT_CLUSTER)
    bronze = layers.bronze_stocks(Feeds(spark, folder).quote_landings)
    stocks = layers.silver_stocks(bronze, month_of=(year, month))
    return rebuild_month(spark, root, stocks, year, month)
