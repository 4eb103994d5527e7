"""Estimated provider counts of many small groups."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickerlake.operators import approx
from plan_figures import exchanged_bytes


def test_provider_estimates_of_small_groups_take_little_room(spark):
    # Made-up articles: 2,000 tickers with three providers each, one of them empty, one NULL.
    news = spark.range(8000).select(
        F.concat(F.lit("T"), F.col("id") % 2000).alias("ticker"),
        F.timestamp_seconds(F.lit(1_700_000_000)).alias("event_time"),
        F.element_at(F.array(F.lit(""), F.lit("A"), F.lit("B"), F.lit(None)),
                     (F.col("id") / 2000).cast("int") + 1).alias("provider"))
    daily = approx.approx_unique_providers(news)
    assert {(r.news_count, r.approx_unique_providers) for r in daily.collect()} == {(4, 3)}
    assert exchanged_bytes(daily) < 2000 * 4 * 400
    nameless = approx.approx_unique_providers(news.where("provider is null"))
    assert {r.approx_unique_providers for r in nameless.collect()} == {0}
