"""Same-day and next-bar joins, and the duplicate audits, on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random
from tickerlake.operators.joins import join_same_day, next_bar_dates


def test_bars_keep_one_row_per_article_or_one_without(spark):
    # Bars and articles below are made up for the test.
    bars = spark.createDataFrame(
        [("A", dt.date(2026, 1, 5), 1.0), ("A", dt.date(2026, 1, 6), 2.0),
         ("B", dt.date(2026, 1, 5), 3.0)], "ticker string, d date, px double")
    news = spark.createDataFrame(
        [("A", dt.date(2026, 1, 6), "x"), ("B", dt.date(2026, 1, 5), "y"),
         ("B", dt.date(2026, 1, 5), "z"), ("B", dt.date(2026, 1, 5), "w"),
         ("A", dt.date(2026, 1, 7), "weekend")], "ticker string, d date, title string")
    out = join_same_day(bars, news, ["ticker", "d"], ["title"]).collect()
    per_bar = {}
    for r in out:
        per_bar.setdefault((r.ticker, r.d), []).append(r.title)
    assert {k: len(v) for k, v in per_bar.items()} == {
        ("A", dt.date(2026, 1, 5)): 1, ("A", dt.date(2026, 1, 6)): 1, ("B", dt.date(2026, 1, 5)): 3}
    assert per_bar[("A", dt.date(2026, 1, 5))] == [None]
    assert "weekend" not in [r.title for r in out]


def test_next_bar_matches_brute_force(spark):
    rng = random.Random(3)
    start = dt.date(2026, 1, 1)
    bars = sorted({("T%d" % rng.randrange(3), start + dt.timedelta(rng.randrange(40)))
                   for _ in range(40)})
    items = sorted({("T%d" % rng.randrange(4), start + dt.timedelta(rng.randrange(45)))
                    for _ in range(60)})
    got = {(r.ticker, r.day): r.bar_date for r in next_bar_dates(
        spark.createDataFrame(bars, "ticker string, day date"),
        spark.createDataFrame(items, "ticker string, day date")).collect()}
    for ticker, day in items:
        later = [d for t, d in bars if t == ticker and d >= day]
        assert got[(ticker, day)] == (min(later) if later else None)


def events(spark, rows):
    return spark.createDataFrame(rows, "ticker string, event_time timestamp, news_id string")
