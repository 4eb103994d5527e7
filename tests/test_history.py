"""Bar versions, article versions, and quotes from keyed files, against plain versions."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tickerlake.operators import conform, history
from tickerlake.plans import analytics, layers, queries
from tickerlake.schemas import SILVER_STOCKS_COLUMNS
from tickerlake.sources import Feeds, parse_keyed_quotes

from test_query_laws import same_rows

BAR = [*history.BAR, *history.BAR_VALUES]


def test_bar_versions_give_the_table_known_at_any_time(spark, sf0001):
    landings = Feeds(spark, sf0001).quote_landings.where(F.col("run_date") >= "2026-10")
    # Made up: a further run date brings earlier bars again, and is then landed without them.
    stamp = F.col("landed_at") + F.expr("interval 100 days")
    again = landings.where(F.col("run_date") < "2026-11").withColumns(
        {"run_date": F.lit("2027-02-01"), "landed_at": F.lit(landings.agg(F.max(stamp)).first()[0])})
    landings = landings.unionByName(again).unionByName(again.limit(1).withColumn("landed_at", stamp))
    quotes = conform.valid_quotes(conform.normalize_quotes(landings))
    spans = history.bar_versions(quotes, landings).cache()
    moments = sorted(r[0] for r in landings.select("landed_at").distinct().collect())
    for moment in (*moments[:2], moments[len(moments) // 3], moments[-2], moments[-1]):
        known = spans.where((F.col("known_from") <= moment) & (
            F.col("known_to").isNull() | (F.col("known_to") > moment))).select(*BAR)
        table = layers.silver_stocks(layers.bronze_stocks(landings.where(F.col("landed_at") <= moment)))
        assert same_rows(known, table.select(*BAR)), moment
    assert spans.groupBy(*BAR).count().where("count > 1").count() > 0  # some version returns


def test_current_bar_versions_are_silver_prices(spark, sf0001):
    current = analytics.bar_version_timeline(spark, sf0001).where(F.col("known_to").isNull())
    assert same_rows(current.select(*BAR), queries.silver_stocks_plan(spark, sf0001).select(*BAR))


def test_article_history(spark, sf0001):
    news = conform.valid_news(conform.live_news_rows(
        Feeds(spark, sf0001).news_landings, keep=("scraped_date", "landed_at")))
    plain = defaultdict(set)
    for r in news.where(F.col("news_id").isNotNull()).collect():
        plain[tuple(r[c] for c in history.ARTICLE_VERSION)].add((r.ticker, r.scraped_date, r.landed_at))
    found = {tuple(r[c] for c in history.ARTICLE_VERSION): r
             for r in analytics.silver_news_history(spark, sf0001).collect()}
    assert found.keys() == plain.keys()
    for key, seen in plain.items():
        row, stamps = found[key], [s[2] for s in seen]
        assert row.tickers == sorted({s[0] for s in seen}) and row.run_dates == sorted({s[1] for s in seen})
        assert row.landings == len({s[1:] for s in seen})
        assert (row.first_landed_at, row.last_landed_at) == (min(stamps), max(stamps))
    parts = [history.article_versions(news.where(c)) for c in ("scraped_date < '2026'", "scraped_date >= '2026'")]
    merged = history.describe_article_versions(history.merge_article_versions(*parts))
    assert same_rows(merged, analytics.silver_news_history(spark, sf0001))


def test_keyed_quotes_join_silver_prices(spark, sf0001):
    feeds = Feeds(spark, sf0001)
    found = queries.backfill_keyed_quotes(spark, sf0001)
    keyed = conform.valid_quotes(conform.normalize_quotes(parse_keyed_quotes(feeds.keyed_quote_files)))
    silver = queries.silver_stocks_plan(spark, sf0001)
    best = {}
    for r in [*keyed.select(*SILVER_STOCKS_COLUMNS).collect(), *silver.collect()]:
        best.setdefault((r.ticker, r.event_date), []).append(r)
    rows = {(r.ticker, r.event_date): r for r in found.collect()}
    assert rows.keys() == best.keys() and len(rows) == found.count() > silver.count()
    for key, row in rows.items():
        assert row.ingestion_timestamp == max(r.ingestion_timestamp for r in best[key])


def test_drawdown_and_scale_laws(spark, sf0001):
    closes = analytics.split_adjusted_closes(spark, sf0001)
    from tickerlake.operators.features import trailing_price_features
    plain = {(r.ticker, r.event_date): r for r in trailing_price_features(closes).collect()}
    scaled = trailing_price_features(closes.withColumn("adj_close", F.col("adj_close") * 8)).collect()
    assert all(r.drawdown <= 0 for r in scaled) and len(scaled) == len(plain)
    for r in scaled:
        same = plain[r.ticker, r.event_date]
        assert (r.return_1, r.volatility_20) == pytest.approx((same.return_1, same.volatility_20))
