"""News envelopes and keyed quote files, on made-up response bodies."""

from __future__ import annotations

import datetime as dt

from tickerlake.operators.payloads import flatten_articles, land_latest_bars, quarantined_payloads
from tickerlake.schemas import NEWS_PAYLOADS, PRICE_HISTORY, WATCHLIST
from tickerlake.sources import parse_keyed_quotes

# Response bodies below are made up for the test.
GOOD = ('{"stock": "AAA", "articles": ['
        '{"id": "1", "content": {"title": " T\\u00e9 ", "provider": null, "pubDate": "2026-01-05T10:00:00Z",'
        ' "providerPublishTime": 1735852360, "canonicalUrl": {"url": "u"}}},'
        '{"id": "2", "content": {"title": "Two", "provider": {"displayName": "Wire"},'
        ' "thumbnail": null, "providerPublishTime": "17358"}},'
        '{"id": "3", "content": null}]}')
BODIES = {1: GOOD, 2: '{"stock": "AAA", "articles": []}', 3: "", 4: "null", 5: "[]",
          6: '{"stock": "AAA", "articles": [{"id": "1"', 7: "<html><body>429</body></html>",
          8: '{"stock": "AAA"}', 9: '{"stock": "AAA", "articles": null}'}
ODD_ARTICLES = ('{"articles": [{"id": "1", "content": {"title": "One", "provider": "Wire", "region": "US"}},'
                ' {"id": "2", "content": "text"}, {"id": "3", "content": {"title": "Three"}}]}')


def payloads(spark):
    rows = [(k, "2026-01-05", dt.datetime(2026, 1, 5), "AAA", body) for k, body in BODIES.items()]
    return spark.createDataFrame(rows, NEWS_PAYLOADS)


def test_invalid_envelopes_are_quarantined_and_valid_ones_flattened(spark):
    df = payloads(spark)
    bad = sorted(r.response_id for r in quarantined_payloads(df).collect())
    assert bad == [3, 4, 5, 6, 7, 8, 9]
    rows = sorted(flatten_articles(df).collect(), key=lambda r: r.news_id)
    assert [r.news_id for r in rows] == ["1", "2", "3"]
    first, second, third = rows
    assert first.title == " Té " and first.provider is None and first.canonical_url == "u"
    assert first.provider_publish_time == "1735852360"
    assert second.provider == "Wire" and second.thumbnail is None
    assert second.provider_publish_time == "17358"
    assert third.title is None and third.stock == "AAA" and third.scraped_date == "2026-01-05"


def bodies_of(spark, *bodies):
    return spark.createDataFrame([(n, "2026-01-05", dt.datetime(2026, 1, 5), "AAA", body)
                                  for n, body in enumerate(bodies)], NEWS_PAYLOADS)


def test_mistyped_fields_are_null_and_spoil_nothing_else(spark):
    df = bodies_of(spark, ODD_ARTICLES)
    assert quarantined_payloads(df).count() == 0
    rows = sorted(flatten_articles(df).collect(), key=lambda r: r.news_id)
    assert [(r.news_id, r.title, r.provider, r.region) for r in rows] == [
        ("1", "One", None, "US"), ("2", None, None, None), ("3", "Three", None, None)]


def test_bodies_with_more_than_one_object_are_quarantined(spark):
    one = '{"articles": [{"id": "1"}]}'
    df = bodies_of(spark, one, f" {one}\n", f"{one} more", f"{one}}}", f"{one}]", f"{one},{one}",
                   '{"articles": {}}', '{"articles": "x"}', None)
    assert sorted(r.response_id for r in quarantined_payloads(df).collect()) == [2, 3, 4, 5, 6, 7, 8]
    assert flatten_articles(df).count() == 2


def test_keyed_quote_files(spark):
    bodies = [(1, "2026-01-05", '{"AAA": {"Open": NaN, "Close": 1.5, "Stock Splits": 2.0,'
                                ' "extracted_date": "2026-01-05"}, "b.l": {"Open": 2}}'),
              (2, "2026-01-05", '{"AAA": {"Open": 1'), (3, "2026-01-05", "{}"),
              (4, "2026-01-05", '{"AAA": {"Open": 1}} rest'), (5, "2026-01-05", None),
              (6, "2026-01-05", '{"AAA": {"Open": 1}}, {"BBB": {"Open": 1}}')]
    df = spark.createDataFrame(bodies, "file_id long, run_date string, body string")
    rows = sorted(parse_keyed_quotes(df).collect(), key=lambda r: r.ticker)
    assert [(r.file_id, r.ticker) for r in rows] == [(1, "AAA"), (1, "b.l")]
    assert rows[0].open != rows[0].open and rows[0].close == 1.5 and rows[0].stock_splits == 2.0
    assert rows[1].open == 2.0 and rows[1].close is None


def test_latest_bar_per_fetch_with_local_day(spark):
    watch = spark.createDataFrame(
        [("AAA", "Co", "X", "USD", "America/New_York", dt.date(2020, 1, 1), None, None)], WATCHLIST)
    at = dt.datetime(2026, 1, 6, 5, 0, tzinfo=dt.timezone.utc)
    hist = spark.createDataFrame([
        ("2026-01-06", "AAA", at, "America/New_York", 1.0, 2.0, 0.5, 1.5, 10.0, 0.0, 0.0),
        ("2026-01-06", "AAA", at, "America/New_York", 1.0, 2.0, 0.5, 1.6, 10.0, 0.0, 0.0),
        ("2026-01-06", "AAA", at - dt.timedelta(days=1), "America/New_York", 9.0, 9.0, 9.0, 9.0,
         99.0, 0.0, 0.0),
        ("2026-01-06", "ZZZ", at, "America/New_York", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0)],
        PRICE_HISTORY)
    rows = land_latest_bars(hist, watch).collect()
    assert len(rows) == 1 and rows[0].close == 1.6 and rows[0].extracted_date == "2026-01-06"
