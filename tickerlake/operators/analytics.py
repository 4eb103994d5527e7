"""Analytic operators over the silver and gold tables.

Windows partitioned by ticker only run over tables with one row per ticker
and day (bars, daily news activity), so each window partition is bounded by
the calendar, not by data volume. Per-article work is done with aggregates
and equi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import utc_date
from tickerlake.operators.joins import next_bar_dates
from tickerlake.operators.landing import broadcast_if_small


def ticker_daily_panel(stock_analytics: DataFrame, news_analytics: DataFrame) -> DataFrame:
    """One row per bar with that day's news count and provider breadth (0 if none)."""
    bars = stock_analytics.select(
        "ticker", utc_date(F.col("event_time")).alias("event_date"), "close_price", "volume",
        "price_change_percent", "day_status")
    news = news_analytics.select("ticker", "event_date", "news_count", "unique_providers")
    return (bars.join(news, ["ticker", "event_date"], "left")
            .select("ticker", "event_date", "close_price", "volume", "price_change_percent",
                    "day_status",
                    F.coalesce("news_count", F.lit(0)).cast("bigint").alias("news_count"),
                    F.coalesce("unique_providers", F.lit(0)).cast("bigint")
                    .alias("unique_providers")))


def news_day_reaction(panel: DataFrame) -> DataFrame:
    """Per ticker: mean |percent move| on news days against quiet days."""
    move = F.abs(F.col("price_change_percent"))
    usable = F.col("price_change_percent").isNotNull() & ~F.isnan(F.col("price_change_percent"))
    has_news = F.col("news_count") > 0
    return panel.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count(F.when(has_news, 1)).cast("bigint").alias("news_days"),
        F.avg(F.when(has_news & usable, move)).alias("mean_abs_move_news"),
        F.avg(F.when((F.col("news_count") == 0) & usable, move)).alias("mean_abs_move_quiet"))


def news_to_next_bar(news: DataFrame, stocks: DataFrame, stock_analytics: DataFrame) -> DataFrame:
    """Every article with the first bar of its ticker on or after its UTC day."""
    items = news.select("ticker", "news_id", "title", F.col("event_time").alias("news_time"),
                        utc_date(F.col("event_time")).alias("day"))
    bar_days = stocks.select("ticker", F.col("event_date").alias("day"))
    mapping = next_bar_dates(bar_days, items)
    moves = stock_analytics.select(
        "ticker", utc_date(F.col("event_time")).alias("bar_date"), "price_change_percent")
    mapping = mapping.join(moves, ["ticker", "bar_date"], "left")
    return (items.join(mapping, ["ticker", "day"], "left")
            .select("ticker", "news_id", "title", "news_time", "bar_date",
                    "price_change_percent"))


def provider_coverage(live_news: DataFrame) -> DataFrame:
    """Per provider: articles, distinct tickers, first and last publication."""
    return (live_news.where(F.col("provider").isNotNull())
            .groupBy("provider")
            .agg(F.count(F.lit(1)).alias("articles"),
                 F.count_distinct("ticker").alias("tickers"),
                 F.min("event_time").alias("first_time"),
                 F.max("event_time").alias("last_time")))


def monthly_ticker_summary(stock_analytics: DataFrame) -> DataFrame:
    """Daily metrics rolled up to ticker and calendar month."""
    return (stock_analytics.groupBy("ticker", "year", "month")
            .agg(F.count(F.lit(1)).alias("trading_days"),
                 F.count(F.when(F.col("day_status") == "GAIN", 1)).cast("bigint")
                 .alias("gain_days"),
                 F.count(F.when(F.col("day_status") == "LOSS", 1)).cast("bigint")
                 .alias("loss_days"),
                 F.sum("volume").alias("total_volume"),
                 F.avg("trading_range").alias("avg_trading_range"),
                 F.min_by("open_price", "event_time").alias("month_open"),
                 F.max_by("close_price", "event_time").alias("month_close")))


def tickers_per_id(rows: DataFrame, id_col: str = "news_id") -> DataFrame:
    """Ids seen under at least two distinct tickers, with the sorted tickers."""
    pairs = rows.where(F.col(id_col).isNotNull()).select(id_col, "ticker").distinct()
    return (pairs.groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("ticker_count"),
                 F.sort_array(F.collect_list("ticker")).alias("tickers"))
            .where(F.col("ticker_count") >= 2))


def archive_live_overlap(news: DataFrame) -> DataFrame:
    """Ticker-days with rows from both the archive and the live feed."""
    return (news.groupBy("ticker", utc_date(F.col("event_time")).alias("event_date"))
            .agg(F.count(F.when(F.col("source_system") == "Kaggle", 1)).cast("bigint")
                 .alias("archive_rows"),
                 F.count(F.when(F.col("source_system") == "Yahoo", 1)).cast("bigint")
                 .alias("live_rows"))
            .where((F.col("archive_rows") > 0) & (F.col("live_rows") > 0)))


def news_fetch_delay(live_news: DataFrame, valid_landed: DataFrame) -> DataFrame:
    """Per provider: articles and hours from publication to first landing."""
    first = (valid_landed.where(F.col("news_id").isNotNull())
             .groupBy("news_id").agg(F.min("landed_at").alias("first_landed_at")))
    articles = live_news.where(F.col("news_id").isNotNull() & F.col("provider").isNotNull())
    delay = ((F.unix_micros("first_landed_at") - F.unix_micros("event_time")) / 3.6e9)
    return (articles.join(first, "news_id")
            .groupBy("provider")
            .agg(F.count(F.lit(1)).alias("articles"),
                 F.avg(delay).alias("avg_delay_hours"),
                 F.max(delay).alias("max_delay_hours")))


def split_adjusted_closes(stocks: DataFrame) -> DataFrame:
    """Closes divided by the product of the ticker's later split ratios."""
    ratio = F.when(F.col("stock_splits").isNotNull() & ~F.isnan("stock_splits")
                   & (F.col("stock_splits") != 0), F.col("stock_splits"))
    later = (Window.partitionBy("ticker").orderBy(F.col("event_date").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    factor = F.aggregate(F.collect_list(ratio).over(later), F.lit(1.0), lambda acc, x: acc * x)
    return (stocks.select("ticker", "event_date", "close_price",
                          factor.alias("split_factor"))
            .withColumn("adj_close", F.col("close_price") / F.col("split_factor")))


def news_count_anomalies(news_analytics: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Ticker-days whose count is ``threshold`` population deviations above the
    ticker's mean."""
    per_ticker = Window.partitionBy("ticker")
    scored = (news_analytics
              .withColumn("_mean", F.avg("news_count").over(per_ticker))
              .withColumn("_sd", F.stddev_pop("news_count").over(per_ticker))
              .where(F.col("_sd") > 0)
              .withColumn("z", (F.col("news_count") - F.col("_mean")) / F.col("_sd")))
    return scored.where(F.col("z") >= threshold).select("ticker", "event_date", "news_count", "z")


def revised_bars(valid_quotes: DataFrame) -> DataFrame:
    """Ticker-days delivered in at least two distinct versions of the bar."""
    return (valid_quotes.groupBy("ticker", "event_date")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("open_price", "high_price", "low_price", "close_price",
                                  "volume").alias("versions"),
                 F.min("ingestion_timestamp").alias("first_landed_at"),
                 F.max("ingestion_timestamp").alias("last_landed_at"))
            .where(F.col("versions") >= 2))


def late_quote_deliveries(valid_quotes: DataFrame) -> DataFrame:
    """Histogram of days between a bar's trading day and its run date."""
    lateness = F.datediff(F.to_date("run_date"), F.col("event_date"))
    return (valid_quotes.select(lateness.alias("lateness_days"), "ticker")
            .groupBy("lateness_days")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("ticker").alias("tickers")))


def unknown_tickers(stocks: DataFrame, news: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Normalised tickers of silver prices and news that are not on the watchlist."""
    listed = broadcast_if_small(watchlist.select("ticker").distinct())
    tagged = (stocks.select("ticker", F.lit("stocks").alias("source"))
              .unionByName(news.select("ticker", F.lit("news").alias("source"))))
    return (tagged.join(listed, "ticker", "left_anti")
            .groupBy("ticker", "source").agg(F.count(F.lit(1)).alias("rows")))


def spelling_variants(spellings: DataFrame) -> DataFrame:
    """Normal forms (trimmed, upper-cased) with more than one raw spelling."""
    distinct = spellings.where(F.col("spelling").isNotNull()).distinct()
    return (distinct.groupBy(F.upper(F.trim("spelling")).alias("ticker"))
            .agg(F.count(F.lit(1)).alias("spellings"),
                 F.sort_array(F.collect_list("spelling")).alias("variants"))
            .where(F.col("spellings") > 1))


def inconsistent_bars(stocks: DataFrame) -> DataFrame:
    """Bars whose prices contradict each other or whose volume is negative."""
    o, h, lo, c = (F.col(x) for x in ("open_price", "high_price", "low_price", "close_price"))
    problem = (F.when(h < lo, "high_below_low")
               .when((o < lo) | (o > h), "open_outside_range")
               .when((c < lo) | (c > h), "close_outside_range")
               .when(F.col("volume") < 0, "negative_volume"))
    return (stocks.select("ticker", "event_date", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def corporate_action_bars(stocks: DataFrame) -> DataFrame:
    """Bars carrying a dividend or a stock split."""
    flagged = (F.col("dividends") > 0) | (F.col("stock_splits").isNotNull()
                                          & (F.col("stock_splits") != 0))
    return stocks.where(flagged).select("ticker", "event_date", "dividends", "stock_splits")


def url_duplicate_articles(news: DataFrame) -> DataFrame:
    """URLs shared by several distinct article ids."""
    pairs = (news.where(F.col("canonical_url").isNotNull() & F.col("news_id").isNotNull())
             .select("canonical_url", "news_id").distinct())
    return (pairs.groupBy("canonical_url")
            .agg(F.count(F.lit(1)).alias("news_ids"),
                 F.sort_array(F.collect_list("news_id")).alias("ids"))
            .where(F.col("news_ids") >= 2))


def stale_tickers(watchlist: DataFrame, stocks: DataFrame, min_gap_days: int = 7) -> DataFrame:
    """Listed tickers whose last bar is more than ``min_gap_days`` before the
    latest bar of all, or that have no bar at all."""
    latest = stocks.agg(F.max("event_date")).first()[0]
    last = stocks.groupBy("ticker").agg(F.max("event_date").alias("last_event_date"))
    listed = watchlist.where(F.col("removed_on").isNull()).select("ticker")
    gap = F.datediff(F.lit(latest), F.col("last_event_date"))
    return (listed.join(last, "ticker", "left")
            .select("ticker", "last_event_date", gap.cast("int").alias("gap_days"))
            .where(F.col("gap_days").isNull() | (F.col("gap_days") > min_gap_days)))
