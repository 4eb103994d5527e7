"""Named analytic queries over the silver and gold layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import analytics, approx, conform, features, history, mentions
from tickerlake.plans import layers
from tickerlake.plans.queries import (
    bronze_live_news, bronze_quotes, live_silver_news_plan, news_analytics_plan,
    silver_news_plan, silver_stocks_plan, stock_analytics_plan,
)
from tickerlake.session import work_folder
from tickerlake.sources import Feeds, sinks


def _valid_live_news(spark: SparkSession, folder: str) -> DataFrame:
    """Validated current-landing live news, before deduplication, with landed_at."""
    bronze = bronze_live_news(spark, folder)
    rows = conform.live_news_rows(bronze, "ingestion_timestamp").withColumn(
        "landed_at", F.col("ingestion_timestamp"))
    return conform.valid_news(rows)


def ticker_daily_panel_plan(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.ticker_daily_panel(stock_analytics_plan(spark, folder),
                                        news_analytics_plan(spark, folder))


def ticker_daily_panel(spark: SparkSession, folder: str) -> DataFrame:
    """One row per bar with its metrics and that day's news activity."""
    return ticker_daily_panel_plan(spark, folder)


def news_to_next_bar(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver article with the first bar on or after its day."""
    stocks = silver_stocks_plan(spark, folder)
    return analytics.news_to_next_bar(silver_news_plan(spark, folder), stocks,
                                      layers.stock_analytics(stocks))


def news_day_reaction(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute move per ticker on news days against quiet days."""
    return analytics.news_day_reaction(ticker_daily_panel_plan(spark, folder))


def provider_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per live news provider: articles, tickers and time span."""
    return analytics.provider_coverage(live_silver_news_plan(spark, folder))


def monthly_ticker_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily price metrics rolled up per ticker and month."""
    return analytics.monthly_ticker_summary(stock_analytics_plan(spark, folder))


def cross_ticker_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Live article ids fetched under two or more tickers."""
    return analytics.tickers_per_id(_valid_live_news(spark, folder))


def archive_live_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-days covered by both the archive and the live feed."""
    return analytics.archive_live_overlap(silver_news_plan(spark, folder))


def news_fetch_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per provider: hours from publication to the article's first landing."""
    return analytics.news_fetch_delay(live_silver_news_plan(spark, folder),
                                      _valid_live_news(spark, folder))


def split_adjusted_closes(spark: SparkSession, folder: str) -> DataFrame:
    """Closes adjusted for the ticker's later stock splits."""
    return analytics.split_adjusted_closes(silver_stocks_plan(spark, folder))


def news_count_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-days with unusually many articles for that ticker."""
    return analytics.news_count_anomalies(news_analytics_plan(spark, folder))


def revised_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars delivered in more than one version."""
    return analytics.revised_bars(layers.valid_quotes(bronze_quotes(spark, folder)))


def late_quote_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after the trading day valid quotes were delivered."""
    return analytics.late_quote_deliveries(layers.valid_quotes(bronze_quotes(spark, folder)))


def unknown_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Silver tickers that are not on the watchlist."""
    return analytics.unknown_tickers(silver_stocks_plan(spark, folder),
                                     silver_news_plan(spark, folder),
                                     Feeds(spark, folder).watchlist)


def ticker_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings of each ticker across the three feeds."""
    feeds = Feeds(spark, folder)
    spellings = (feeds.quote_landings.select(F.col("ticker").alias("spelling"))
                 .unionByName(feeds.news_landings.select(F.col("stock").alias("spelling")))
                 .unionByName(feeds.headline_archive.select(F.col("stock").alias("spelling"))))
    return analytics.spelling_variants(spellings)


def inconsistent_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Silver bars whose prices contradict each other."""
    return analytics.inconsistent_bars(silver_stocks_plan(spark, folder))


def corporate_action_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Silver bars with a dividend or a split."""
    return analytics.corporate_action_bars(silver_stocks_plan(spark, folder))


def url_duplicate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Article URLs shared by several article ids."""
    return analytics.url_duplicate_articles(silver_news_plan(spark, folder))


def stale_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Listed tickers whose prices stop well before the latest bar."""
    return analytics.stale_tickers(Feeds(spark, folder).watchlist,
                                   silver_stocks_plan(spark, folder))


def approx_unique_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Daily news activity with a sketched distinct provider count."""
    return approx.approx_unique_providers(silver_news_plan(spark, folder))


def approx_news_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated quantiles of each ticker's daily news count."""
    return approx.approx_news_count_quantiles(news_analytics_plan(spark, folder))


def approx_top_news_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten tickers with the most live news rows."""
    return approx.top_tickers_by_rows(live_silver_news_plan(spark, folder), 10)


def approx_monthly_distinct_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct live articles per publication month."""
    return approx.approx_monthly_distinct(_valid_live_news(spark, folder))


def sample_headlines_per_ticker(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Up to fifty silver news rows per ticker, drawn at random from a seed."""
    return approx.sample_per_ticker(silver_news_plan(spark, folder), 50, seed)


def trailing_price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return, 20-bar average and volatility, and drawdown of every bar."""
    return features.trailing_price_features(split_adjusted_closes(spark, folder))


def news_spike_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Average moves from five bars before to five bars after days of unusually heavy news."""
    return features.moves_around_events(trailing_price_features(spark, folder),
                                        news_count_anomalies(spark, folder))


def ticker_month_news_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and month, the share of trading days with a live article."""
    live = layers.silver_news(bronze_live_news(spark, folder), None, ("ticker", "news_id"))
    return features.monthly_news_coverage(silver_stocks_plan(spark, folder), live)


def headline_company_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Every watchlist company that a silver headline names."""
    return mentions.company_mentions(silver_news_plan(spark, folder), Feeds(spark, folder).watchlist)


def bar_version_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each bar, with the time span in which it was current."""
    landings = Feeds(spark, folder).quote_landings
    quotes = conform.valid_quotes(conform.normalize_quotes(landings))
    return history.bar_versions(quotes, landings)


def silver_news_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each live article, stored as a table of its own."""
    rows = conform.valid_news(conform.live_news_rows(
        Feeds(spark, folder).news_landings, keep=("scraped_date", "landed_at")))
    stored = sinks.materialize(spark, history.article_versions(rows), work_folder(spark, "news_history"))
    return history.describe_article_versions(stored)
