"""The daily run: take one run date through every layer of an existing lake.

Only months that the run date touches are rewritten, in each layer: a merge tells which
silver months it changed, and only those gold months are computed again. All of them
are switched to new folders (see ``sources.months``), so the old rows are still there to
tell what the run changed.

A note written before the first change remembers how the lake looked. A run that was
stopped is started again with the same arguments: every step can be repeated, and the
report still compares with the lake before the first attempt.

If the run date had been landed before, with other rows, older deliveries may count again.
Silver is then computed from all bronze snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.plans import incremental, jobs, layers
from tickerlake.schemas import (
    MARKET_EVENTS, NEWS_ANALYTICS, SILVER_STOCKS, STOCK_ANALYTICS,
)
from tickerlake.session import work_folder
from tickerlake.sources import Feeds, sinks
from tickerlake.sources.months import Months, MonthTable

MONTH_TABLES = {
    "silver_stocks": SILVER_STOCKS, "silver_news": incremental.NEWS_STORED,
    "market_events": MARKET_EVENTS, "stock_analytics": STOCK_ANALYTICS,
    "news_analytics": NEWS_ANALYTICS,
}


def row_changes(before: DataFrame, after: DataFrame) -> tuple[int, int]:
    """How many rows only ``after`` and only ``before`` has, repeats counted."""
    signed = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    net = signed.groupBy(*before.columns).agg(F.sum("_n").alias("_n"))
    added, removed = net.agg(F.sum(F.greatest("_n", F.lit(0))),
                             F.sum(F.greatest(-F.col("_n"), F.lit(0)))).first()
    return added or 0, removed or 0


def _bronze_change(spark: SparkSession, lake: jobs.Lake, name: str, landed: DataFrame,
                   run_date: str) -> tuple[int, int, int]:
    """(rows before, added, removed) of a bronze table if ``landed`` becomes its snapshot."""
    stored = jobs.REFRESH_TABLES[name](spark, lake)
    old = stored.where(F.col("date") == run_date)
    changes = row_changes(old, landed.select(*old.columns)) if not landed.isEmpty() else (0, 0)
    return stored.count(), *changes


def refresh_run_date(spark: SparkSession, root: str, quote_landings: DataFrame,
                     news_landings: DataFrame, run_date: str) -> DataFrame:
    """Add ``run_date`` to the lake at ``root``; what changed, one row per table.

    The landings may hold other run dates too, which are ignored. A feed without rows for
    the run date adds nothing. Columns: table_name, rows_before, rows_after, rows_added,
    rows_removed.
    """
    lake = jobs.Lake(root)
    landed = {
        "bronze_stocks": layers.bronze_stocks(quote_landings.where(F.col("run_date") == run_date)),
        "bronze_news": layers.bronze_news(news_landings.where(F.col("scraped_date") == run_date)),
    }
    tables = {name: MonthTable(spark, getattr(lake, name), schema)
              for name, schema in MONTH_TABLES.items()}
    note_path = f"{lake.root}/daily/{run_date}.json"
    note = sinks.read_note(spark, note_path)
    if not note:
        note = {"bronze": {name: _bronze_change(spark, lake, name, rows, run_date)
                           for name, rows in landed.items()},
                "months": {name: [[*m, f] for m, f in t.months.items()] for name, t in tables.items()}}
        sinks.write_note(spark, note_path, note)
    before: dict[str, Months] = {name: {(y, m): folder for y, m, folder in months}
                                 for name, months in note["months"].items()}

    for name, rows in landed.items():
        sinks.write_snapshots(rows, getattr(lake, name))
    _update_silver(spark, lake, tables, run_date,
                   replaced={name for name, (_, _, removed) in note["bronze"].items() if removed})
    _update_gold(tables, {name: _changed(before[name], tables[name]) for name in tables})

    report = [(name, count, count + added - removed, added, removed)
              for name, (count, added, removed) in note["bronze"].items()]
    headlines = jobs.read_bronze_headlines(spark, lake).count()
    report.append(("bronze_headlines", headlines, headlines, 0, 0))
    for name, table in tables.items():
        visible = [c for c in table.schema.names if c != incremental.RUN_DATE]
        changed = _changed(before[name], table)
        old, new = (table.read_folders([folders[m] for m in sorted(changed) if m in folders]).select(*visible)
                    for folders in (before[name], table.months))
        added, removed = row_changes(old, new)
        after = table.read().count()
        report.append((name, after - added + removed, after, added, removed))
    sinks.write_note(spark, note_path, None)
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint, "
                                         "rows_added bigint, rows_removed bigint")


def _changed(before: Months, table: MonthTable) -> set[incremental.Month]:
    return {m for m in before.keys() | table.months.keys() if before.get(m) != table.months.get(m)}


def _update_silver(spark: SparkSession, lake: jobs.Lake, tables: dict[str, MonthTable],
                   run_date: str, replaced: set[str]) -> None:
    def snapshot(read: object) -> DataFrame:
        return read(spark, lake).where(F.col("date") == run_date)

    stocks, news = tables["silver_stocks"], tables["silver_news"]
    if "bronze_stocks" in replaced:
        rows = layers.silver_stocks(jobs.read_bronze_stocks(spark, lake))
        stocks.replace(rows, set(stocks.months))
    else:
        incremental.merge_quotes(stocks, layers.valid_quotes(snapshot(jobs.read_bronze_stocks)))
    if "bronze_news" in replaced:
        news.replace(jobs.silver_news_rows(spark, lake), set(news.months), index=None)
    else:
        incremental.merge_news(news, incremental.live_valid_news(snapshot(jobs.read_bronze_news)), run_date)


def _update_gold(tables: dict[str, MonthTable], changed: dict[str, set[incremental.Month]]) -> None:
    """Compute the gold months again whose silver months changed."""
    of_stocks, of_news = changed["silver_stocks"], changed["silver_news"]
    stocks, news = tables["silver_stocks"], tables["silver_news"]
    if of_stocks:
        tables["stock_analytics"].replace(layers.stock_analytics(stocks.read(of_stocks)), of_stocks)
    if of_news:
        tables["news_analytics"].replace(layers.news_analytics(news.read(of_news)), of_news)
    if of_stocks | of_news:
        events = layers.market_events(stocks.read(of_stocks | of_news), news.read(of_stocks | of_news))
        tables["market_events"].replace(events, of_stocks | of_news)


def refresh_newest_run_date(spark: SparkSession, folder: str) -> DataFrame:
    """Add the newest run date of the landings to a lake built from all earlier ones."""
    feeds = Feeds(spark, folder)
    quotes, news = feeds.quote_landings, feeds.news_landings
    newest = quotes.agg(F.max("run_date").alias("d")).unionByName(
        news.agg(F.max("scraped_date").alias("d"))).agg(F.max("d")).first()[0]
    root = work_folder(spark, "refresh_run_date")
    jobs.refresh_all(spark, root, quotes.where(F.col("run_date") < newest),
                     news.where(F.col("scraped_date") < newest), feeds.headline_archive)
    return refresh_run_date(spark, root, quotes, news, newest)
