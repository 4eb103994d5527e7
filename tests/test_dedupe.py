"""Validation before keep-latest, tie order and NULL-id handling."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import Row

from tickerlake.operators.dedupe import dedupe_news, keep_latest
from tickerlake.plans import layers
from tickerlake.schemas import SILVER_NEWS_COLUMNS, SILVER_STOCKS_COLUMNS, QUOTE_LANDINGS

T1 = dt.datetime(2026, 8, 18, 22, 0)
T2 = dt.datetime(2026, 8, 19, 22, 0)


# Quote rows below are made up for the test.
def quote(run_date, landed_at, ticker="AAPL", day="2026-08-18", o=1.0, h=2.0, lo=0.5, c=1.5,
          v=100.0, div=0.0):
    return Row(run_date=run_date, landed_at=landed_at, open=o, high=h, low=lo, close=c,
               volume=v, dividends=div, stock_splits=0.0, ticker=ticker, extracted_date=day)


def silver(spark, rows):
    df = spark.createDataFrame(rows, QUOTE_LANDINGS)
    return layers.silver_stocks(layers.bronze_stocks(df))


def test_each_required_quote_field_null_drops_the_row(spark):
    base = quote("2026-08-18", T1)
    fields = ["ticker", "extracted_date", "open", "high", "low", "close", "volume"]
    rows = [base.asDict() | {f: None} for f in fields]
    rows.append(base.asDict() | {"dividends": None, "ticker": "KEEP"})
    out = silver(spark, [Row(**r) for r in rows]).collect()
    assert [r.ticker for r in out] == ["KEEP"] and out[0].dividends is None


def test_incomplete_newer_delivery_does_not_hide_older_one(spark):
    rows = [quote("2026-08-18", T1, c=310.03), quote("2026-08-19", T2, c=None)]
    out = silver(spark, rows).collect()
    assert len(out) == 1 and out[0].close_price == 310.03


def test_revised_bar_replaces_the_earlier_one(spark):
    rows = [quote("2026-08-18", T1, o=307.53), quote("2026-08-19", T2, o=307.58)]
    out = silver(spark, rows).collect()
    assert [r.open_price for r in out] == [307.58]
    assert out[0].ingestion_timestamp == T2


def test_same_ingestion_time_gives_the_same_winner_in_any_order(spark):
    rows = [quote("2026-08-18", T1, o=2.0), quote("2026-08-18", T1, o=1.0),
            quote("2026-08-18", T1, o=float("nan"))]
    winners = set()
    for perm in itertools.permutations(rows):
        out = silver(spark, list(perm)).collect()
        winners.add(tuple(out[0]))
    assert len(winners) == 1
    assert next(iter(winners))[SILVER_STOCKS_COLUMNS.index("open_price")] == 1.0


def test_dedupe_is_idempotent(spark):
    rows = [quote("2026-08-18", T1, o=2.0), quote("2026-08-19", T2, o=1.0, day="2026-08-19")]
    once = silver(spark, rows)
    twice = keep_latest(once, ["ticker", "event_date"], "ingestion_timestamp", SILVER_STOCKS_COLUMNS)
    assert sorted(once.collect()) == sorted(twice.select(*SILVER_STOCKS_COLUMNS).collect())


NEWS_SCHEMA = ("ticker string, title string, summary string, event_time timestamp, "
               "provider string, news_id string, canonical_url string, thumbnail string, "
               "source_system string, ingestion_timestamp timestamp, year int, month int, day int")


def news_row(ticker, news_id, title, at=T1):
    return Row(ticker=ticker, title=title, summary=None, event_time=T1, provider="Wire",
               news_id=news_id, canonical_url=None, thumbnail=None, source_system="Yahoo",
               ingestion_timestamp=at, year=2026, month=8, day=18)


def test_news_id_under_two_tickers(spark):
    rows = [news_row("AAA", "N1", "Story"), news_row("BBB", "N1", "Story")]
    df = spark.createDataFrame(rows, NEWS_SCHEMA)
    assert dedupe_news(df, SILVER_NEWS_COLUMNS).count() == 1
    assert dedupe_news(df, SILVER_NEWS_COLUMNS, ("ticker", "news_id")).count() == 2
    assert dedupe_news(df, SILVER_NEWS_COLUMNS).first().ticker == "AAA"


def test_identical_headlines_without_id_are_all_kept(spark):
    rows = [news_row("AAA", None, "Same"), news_row("AAA", None, "Same"),
            news_row("AAA", "N2", "Old", T1), news_row("AAA", "N2", "New", T2)]
    out = dedupe_news(spark.createDataFrame(rows, NEWS_SCHEMA), SILVER_NEWS_COLUMNS).collect()
    assert sorted(r.title for r in out) == ["New", "Same", "Same"]
