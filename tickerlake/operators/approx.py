"""Approximate aggregates and sampling for cheaper large runs.

Distinct counts use HyperLogLog sketches and quantiles use Greenwald-Khanna
summaries (``percentile_approx``); both merge map-side partial sketches, so no
group is ever collected in one place. Few large groups are counted with
``approx_count_distinct``, whose sketches have their full size from the start,
many small ones with ``hll_sketch_agg``, whose sketches grow with their content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions import calendar_parts, utc_date
from tickerlake.schemas import SILVER_NEWS_COLUMNS

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Binary logarithm of a growing sketch's registers; its error is below DISTINCT_RSD too.
SKETCH_SIZE = 14
# Quantile summary accuracy: rank error at most days / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_unique_providers(news: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Daily news activity with the provider count estimated by a sketch."""
    # Hashed, because sketches of texts leave out the empty text.
    provider = F.when(F.col("provider").isNotNull(), F.xxhash64("provider"))
    daily = (news.select("ticker", utc_date(F.col("event_time")).alias("event_date"),
                         "provider")
             .groupBy("ticker", "event_date")
             .agg(F.count(F.lit(1)).alias("news_count"),
                  F.hll_sketch_estimate(F.hll_sketch_agg(provider, sketch_size))
                  .alias("approx_unique_providers")))
    parts = calendar_parts(F.col("event_date"))
    return daily.select("ticker", "event_date", "news_count", "approx_unique_providers",
                        parts["year"].alias("year"), parts["month"].alias("month"))


def approx_news_count_quantiles(news_analytics: DataFrame,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per ticker: days, and estimated median, 90th and 99th percentile of news_count."""
    q = F.percentile_approx("news_count", [0.5, 0.9, 0.99], accuracy)
    return (news_analytics.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
            .select("ticker", "days",
                    F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))


def top_tickers_by_rows(news: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` tickers with the most rows, with their counts.

    Counts are exact: a partial count per task, one shuffle of one row per
    (task, ticker), then a bounded top-n on the driver side of the plan.
    """
    return (news.groupBy("ticker").agg(F.count(F.lit(1)).alias("est_rows"))
            .orderBy(F.col("est_rows").desc(), F.col("ticker").asc())
            .limit(n))


def approx_monthly_distinct(news: DataFrame, id_col: str = "news_id",
                            rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC publication month: the estimated number of distinct ids."""
    parts = calendar_parts(utc_date(F.col("event_time")))
    return (news.where(F.col(id_col).isNotNull())
            .groupBy(parts["year"].alias("year"), parts["month"].alias("month"))
            .agg(F.approx_count_distinct(id_col, rsd).alias("approx_articles")))


def sample_per_ticker(news: DataFrame, n: int = 50, seed: int = 0) -> DataFrame:
    """Up to ``n`` rows per ticker, drawn uniformly without replacement.

    Each row's priority is a hash of the seed, all of its values and its number
    among equal rows, so that repeated rows are drawn independently and the same
    seed gives the same sample on any partitioning. Ranking with
    ``row_number() <= n`` becomes a ``WindowGroupLimit``: every task keeps at
    most ``n`` rows per ticker before the shuffle, so a ticker holding a large
    share of the rows never reaches one task whole.
    """
    numbered = news.groupBy(*news.columns).agg(F.count(F.lit(1)).alias("_rows")).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
    priority = F.xxhash64(F.lit(seed), "_copy", *[F.col(c) for c in news.columns])
    window = Window.partitionBy("ticker").orderBy(
        priority, *[F.col(c).asc_nulls_last() for c in news.columns])
    return (numbered.withColumn("_pick", F.row_number().over(window))
            .where(F.col("_pick") <= n)
            .select(*[c for c in SILVER_NEWS_COLUMNS if c in news.columns]))
