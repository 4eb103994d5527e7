"""Laws of the queries without reference SQL, checked on the smallest tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickerlake.plans import (
    analytics, audits, graph_queries, incremental, jobs, landing, layers, queries, serving,
)
from tickerlake.session import work_folder
from tickerlake.sources import Feeds


def same_rows(a, b) -> bool:
    """Equal multisets of rows, with Spark's equality (NaN equals NaN)."""
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_news_counts_add_up_to_silver(spark, sf0001):
    total = queries.gold_news_analytics(spark, sf0001).agg(F.sum("news_count")).first()[0]
    assert total == queries.silver_news(spark, sf0001).count()


def test_rejected_and_valid_quotes_partition_the_current_landing(spark, sf0001):
    current = queries.bronze_quotes(spark, sf0001).count()
    valid = layers.valid_quotes(queries.bronze_quotes(spark, sf0001)).count()
    assert audits.rejected_quotes(spark, sf0001).count() + valid == current


def test_rejected_and_valid_news_partition_the_inputs(spark, sf0001):
    live = queries.bronze_live_news(spark, sf0001).count()
    archive = queries.cleaned_headlines(spark, sf0001).count()
    valid = layers.valid_news(queries.bronze_live_news(spark, sf0001),
                              queries.cleaned_headlines(spark, sf0001)).count()
    assert audits.rejected_news(spark, sf0001).count() + valid == live + archive


def test_quarantine_and_landing_split_every_response(spark, sf0001):
    payloads = Feeds(spark, sf0001).news_payloads
    bad = {r.response_id for r in landing.quarantine_news_payloads(spark, sf0001).collect()}
    landed = landing.land_live_news(spark, sf0001)
    good = payloads.where(~F.col("response_id").isin(list(bad))) if bad else payloads
    from tickerlake.operators.payloads import flatten_articles
    assert flatten_articles(good).count() == landed.count()
    assert flatten_articles(payloads.where(F.col("response_id").isin(list(bad)))).count() == 0
    assert set(landed.columns) == {"stock", "news_id", "title", "summary", "pub_date", "provider",
                                   "provider_publish_time", "canonical_url", "thumbnail",
                                   "language", "region", "scraped_date"}


def test_landed_quotes_are_one_per_fetch_and_ticker(spark, sf0001):
    landed = landing.land_live_quotes(spark, sf0001)
    assert landed.count() == landed.select("run_date", "ticker").distinct().count()
    watch = {r.ticker for r in Feeds(spark, sf0001).watchlist.collect()}
    assert {r.ticker for r in landed.select("ticker").distinct().collect()} <= watch


def test_file_manifest_counts_every_row(spark, sf0001):
    manifest = audits.file_manifest(spark, sf0001)
    assert manifest.agg(F.sum("row_count")).first()[0] == queries.gold_stock_analytics(
        spark, sf0001).count()
    assert manifest.select("file_path").distinct().count() == manifest.count()


def test_sample_is_exact_size_and_repeatable(spark, sf0001):
    news = queries.silver_news_plan(spark, sf0001)
    sizes = {r.ticker: r["count"] for r in news.groupBy("ticker").count().collect()}
    sample = analytics.sample_headlines_per_ticker(spark, sf0001, seed=11)
    got = {r.ticker: r["count"] for r in sample.groupBy("ticker").count().collect()}
    assert got == {t: min(50, n) for t, n in sizes.items()}
    again = analytics.sample_headlines_per_ticker(spark, sf0001, seed=11)
    assert sorted(sample.collect()) == sorted(again.collect())
    assert sample.exceptAll(news).count() == 0


def test_approximate_counts_are_close(spark, sf0001):
    approx = analytics.approx_unique_providers(spark, sf0001)
    exact = queries.news_analytics_plan(spark, sf0001)
    rows = approx.join(exact, ["ticker", "event_date"]).collect()
    assert len(rows) == exact.count() == approx.count()
    close = [abs(r.approx_unique_providers - r.unique_providers) <= max(1, 0.05 * r.unique_providers)
             and (r.approx_unique_providers == 0) == (r.unique_providers == 0) for r in rows]
    assert sum(close) >= 0.95 * len(rows)


def test_quantiles_are_ordered_and_taken_from_the_data(spark, sf0001):
    rows = analytics.approx_news_count_quantiles(spark, sf0001).collect()
    counts = {}
    for r in queries.news_analytics_plan(spark, sf0001).collect():
        counts.setdefault(r.ticker, []).append(r.news_count)
    for r in rows:
        values = sorted(counts[r.ticker])
        assert r.days == len(values) and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            rank = math.ceil(q * len(values))
            slack = max(1, int(0.01 * len(values)))
            assert v in values[max(0, rank - 1 - slack):rank + slack]


def test_upserts_equal_full_rebuilds(spark, sf0001):
    assert same_rows(incremental.upsert_silver_stocks(spark, sf0001),
                     queries.silver_stocks(spark, sf0001))
    assert same_rows(incremental.upsert_silver_news(spark, sf0001),
                     queries.silver_news(spark, sf0001))


def test_serving_loads(spark, sf0001):
    report = {r.table_name: r.row_count for r in serving.publish_gold_query(spark, sf0001).collect()}
    assert report == {"market_events": queries.market_events_plan(spark, sf0001).count(),
                      "stock_analytics": queries.stock_analytics_plan(spark, sf0001).count(),
                      "news_analytics": queries.news_analytics_plan(spark, sf0001).count()}
    loaded = serving.load_by_name(spark, sf0001)
    assert loaded.columns[0] == "LOAD_NOTE" and loaded.columns[-1] == "TICKER"
    gold = queries.stock_analytics_plan(spark, sf0001)
    assert same_rows(loaded.select(*reversed(loaded.columns[1:])).toDF(*gold.columns), gold)
    reloaded = serving.reload_serving_table(spark, sf0001)
    assert same_rows(reloaded, queries.news_analytics_plan(spark, sf0001))


def test_publishing_keeps_the_duplicate_summary(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    lake = jobs.build_gold(spark, work_folder(spark, "published"), feeds.quote_landings,
                           feeds.news_landings, feeds.headline_archive)
    for _ in range(2):
        serving.publish_gold(spark, lake.root, "published_gold")
    assert same_rows(spark.table("published_gold.market_events_duplicates"),
                     audits.duplicate_summary(spark, sf0001))
    report = {r.table_name: r for r in spark.table("published_gold.published_gold_report").collect()}
    assert set(report) == {"market_events", "stock_analytics", "news_analytics"}
    for name in ("stock_analytics", "news_analytics"):
        assert tuple(report[name])[2:] == (None, None, 0)
        assert report[name].row_count == spark.table(f"published_gold.{name}").count() > 0


def test_serving_report_counts_repeated_keys(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS repeated_keys")
    for name, keys in serving.SERVING_KEYS.items():
        rows = [("A", None, "x"), ("A", None, "x"), ("A", None, "x"), ("B", None, None),
                ("B", None, None), ("C", None, "y")]
        spark.createDataFrame(rows, "ticker string, event_time timestamp, news_id string").withColumn(
            "event_date", F.to_date("event_time")).write.mode("overwrite").saveAsTable(f"repeated_keys.{name}")
    report = serving.serving_report(spark, "repeated_keys").collect()
    assert [tuple(r)[1:] for r in report] == [(6, 3, 3, 2)] * 3


def test_rebuilt_month_equals_that_month_of_the_table(spark, sf0001):
    month = serving.rebuild_gold_month(spark, sf0001, 2026, 3)
    expected = queries.stock_analytics_plan(spark, sf0001).where(
        (F.col("year") == 2026) & (F.col("month") == 3))
    assert same_rows(month, expected)


def test_refresh_reports_every_table(spark, sf0001):
    report = {r.table_name: r.row_count for r in queries.refresh_all(spark, sf0001).collect()}
    assert report["silver_stocks"] == queries.silver_stocks_plan(spark, sf0001).count()
    assert report["market_events"] == queries.market_events_plan(spark, sf0001).count()
    assert report["bronze_headlines"] == queries.cleaned_headlines(spark, sf0001).count()
    assert report["bronze_stocks"] == queries.bronze_quotes(spark, sf0001).count()
    assert len(report) == 8


@pytest.mark.parametrize("fn", [graph_queries.comention_components, graph_queries.comention_rank
                                ])
def test_text_and_graph_queries_run(spark, sf0001, fn):
    assert fn(spark, sf0001).count() >= 0


def test_repeated_rows_are_sampled_independently(spark):
    from tickerlake.operators.approx import sample_per_ticker

    # Made-up headlines: one row among 50 equal ones, 50 places for 51 rows.
    rows = spark.createDataFrame([("A", "same")] * 50 + [("A", "other")], "ticker string, title string")
    drawn = sum(sample_per_ticker(rows, 50, seed).where("title = 'other'").count() for seed in range(12))
    assert drawn >= 10


def test_fetches_reach_gold(spark, sf0001):
    found = landing.fetch_to_gold(spark, sf0001)
    quotes = landing.land_live_quotes(spark, sf0001).withColumn("landed_at", F.to_timestamp("run_date"))
    news = landing.land_live_news(spark, sf0001).withColumn("landed_at", F.to_timestamp("scraped_date"))
    stocks = layers.silver_stocks(layers.bronze_stocks(quotes))
    expected = layers.market_events(stocks, layers.silver_news(
        layers.bronze_news(news), queries.cleaned_headlines(spark, sf0001)))
    assert same_rows(found, expected) and found.count() > 0
