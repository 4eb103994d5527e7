"""Streaming silver prices: re-landings, late rows, batches and restarts."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from plan_figures import exchanged_bytes, scanned_rows
from tickerlake.plans import layers
from tickerlake.schemas import (
    NEWS_LANDINGS, QUOTE_LANDINGS, SILVER_NEWS, SILVER_NEWS_COLUMNS, SILVER_STOCKS_COLUMNS,
)
from tickerlake.session import work_folder
from tickerlake.sources import Feeds, sinks
from tickerlake.streaming.derived import NewsDerived, news_bursts
from tickerlake.streaming.landings import (
    StreamTables, apply_news_batch, apply_quote_batch, stream_quotes,
)


def landing(run_date, landed_at, rows):
    return [(run_date, landed_at, o, o + 1, o - 1, o + 0.5, 100.0, 0.0, 0.0, t, d)
            for t, d, o in rows]


# Landings below are made up for the test.
L1 = landing("2026-03-02", dt.datetime(2026, 3, 2, 22), [("AAA", "2026-03-02", 10.0),
                                                         ("BBB", "2026-03-02", 20.0)])
# The same run date landed again: BBB's bar is gone, AAA is revised.
L2 = landing("2026-03-02", dt.datetime(2026, 3, 2, 23), [("AAA", "2026-03-02", 11.0)])
# A later run date repeats AAA late and brings a bar from the previous month.
L3 = landing("2026-03-04", dt.datetime(2026, 3, 4, 22), [("AAA", "2026-03-02", 12.0),
                                                         ("CCC", "2026-02-27", 30.0),
                                                         (" ccc ", "junk", 1.0)])


def _write(spark, folder, rows):
    spark.createDataFrame(rows, QUOTE_LANDINGS).coalesce(1).write.mode("append").parquet(folder)


def _batch_silver(spark, rows):
    return layers.silver_stocks(layers.bronze_stocks(spark.createDataFrame(rows, QUOTE_LANDINGS)))


def test_stream_equals_batch_after_restart(spark):
    source = work_folder(spark, "stream_source")
    root = work_folder(spark, "stream_silver")
    _write(spark, source, L1)
    first = stream_quotes(spark, source, root, files_per_batch=1)
    assert sorted(first.collect()) == sorted(_batch_silver(spark, L1).collect())
    _write(spark, source, L2)
    second = stream_quotes(spark, source, root, files_per_batch=1)
    assert sorted(second.collect()) == sorted(_batch_silver(spark, L1 + L2).collect())
    _write(spark, source, L3)
    final = stream_quotes(spark, source, root, files_per_batch=1)
    expected = _batch_silver(spark, L1 + L2 + L3)
    assert sorted(final.collect()) == sorted(expected.select(*SILVER_STOCKS_COLUMNS).collect())
    rows = {r.ticker: r.open_price for r in final.collect()}
    assert rows == {"AAA": 12.0, "CCC": 30.0}
    again = stream_quotes(spark, source, root, files_per_batch=1)
    assert again.count() == final.count()
    assert final.where(F.col("ticker") == "BBB").count() == 0


def news_landing(spark, run_date, hour, articles):
    """Made-up articles (id, title, day of publication), landed at an hour of the run date."""
    landed = dt.datetime.fromisoformat(run_date) + dt.timedelta(hours=hour)
    return spark.createDataFrame(
        [(run_date, landed, "AAA", i, title, "", f"{day}T10:00:00Z", "P", None, None, None, None, None)
         for i, title, day in articles], NEWS_LANDINGS)


def test_replaced_landings_bring_back_older_versions(spark):
    draw = random.Random(3)
    news, quotes = (StreamTables(work_folder(spark, n)) for n in ("stream_news", "stream_quotes"))
    news_so_far = quotes_so_far = None
    for batch_id, run_date in enumerate(["2026-01-30", "2026-02-02", "2026-02-03", "2026-02-02", "2026-01-30"]):
        # An article can change its day, and so its month, from one landing to the next.
        batch = news_landing(spark, run_date, 10 + batch_id, [
            (draw.choice([None, *"abcdefgh"]), f"title {batch_id}-{n}",
             draw.choice(["2025-12-31", "2026-01-29", "2026-02-01"])) for n in range(6)])
        bars = spark.createDataFrame(landing(
            run_date, dt.datetime.fromisoformat(run_date) + dt.timedelta(hours=10 + batch_id),
            [(t, draw.choice(["2026-01-29", "2026-02-02"]), batch_id + 1.0)
             for t in draw.sample("ABCDEF", 4)]), QUOTE_LANDINGS)
        news_so_far = batch if news_so_far is None else news_so_far.union(batch)
        quotes_so_far = bars if quotes_so_far is None else quotes_so_far.union(bars)
        for _ in range(2 if batch_id == 3 else 1):  # a batch may be repeated after a stop
            apply_news_batch(spark, news, batch, batch_id)
            apply_quote_batch(spark, quotes, bars, batch_id)
        for tables, columns, expected in [
                (news, SILVER_NEWS_COLUMNS, layers.silver_news(layers.bronze_news(news_so_far), None)),
                (quotes, SILVER_STOCKS_COLUMNS, layers.silver_stocks(layers.bronze_stocks(quotes_so_far)))]:
            found = sinks.read_partitioned(spark, tables.table, columns)
            assert sorted(found.collect(), key=repr) == sorted(expected.select(*columns).collect(), key=repr)


def test_a_batch_does_not_move_the_articles_of_other_months(spark, monkeypatch):
    tables = StreamTables(work_folder(spark, "stream_news"))
    history = [(f"id{n}", f"title {n} " * 20, "2025-11-03") for n in range(2_000)]
    apply_news_batch(spark, tables, news_landing(spark, "2025-11-04", 22, history), 0)
    moved, replace = [], sinks.replace_months

    def measured(spark, root, rows, *rest):
        moved.append(exchanged_bytes(rows))
        replace(spark, root, rows, *rest)

    monkeypatch.setattr(sinks, "replace_months", measured)
    # Large batches have too many ids to broadcast them.
    thresholds = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = [spark.conf.get(name, None) for name in thresholds]
    try:
        for name in thresholds:
            spark.conf.set(name, "-1")
        apply_news_batch(spark, tables, news_landing(
            spark, "2026-01-05", 22, [("new", "title", "2026-01-05")]), 1)
    finally:
        for name, value in zip(thresholds, before):
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert moved[0] < 10_000


def test_a_batch_does_not_read_the_stored_rows_of_other_run_dates(spark, monkeypatch):
    tables = StreamTables(work_folder(spark, "stream_news"))
    history = [(f"id{n}", f"title {n}", "2025-11-03") for n in range(2_000)]
    apply_news_batch(spark, tables, news_landing(spark, "2025-11-04", 22, history), 0)
    read, replace = [], sinks.replace_months

    def measured(spark, root, rows, *rest):
        read.append(scanned_rows(rows))
        replace(spark, root, rows, *rest)

    monkeypatch.setattr(sinks, "replace_months", measured)
    apply_news_batch(spark, tables, news_landing(
        spark, "2026-01-05", 22, [("new", "title", "2026-01-05")]), 1)
    assert 0 < read[0] < 20


def test_rows_without_a_run_date_stay_out_of_a_streamed_table(spark):
    # Made-up landings of twelve run dates, in two batches; some rows have no run date.
    tables = StreamTables(work_folder(spark, "stream_quotes"))
    rows = [row for n in range(1, 13) for row in landing(
        f"2026-03-{n:02}" if n % 5 else None, dt.datetime(2026, 3, n, 22), [("AAA", f"2026-03-{n:02}", n * 1.0)])]
    for batch_id, batch in enumerate([rows, rows[3:5] + L1]):
        apply_quote_batch(spark, tables, spark.createDataFrame(batch, QUOTE_LANDINGS), batch_id)
    found = sinks.read_partitioned(spark, tables.table, SILVER_STOCKS_COLUMNS)
    assert sorted(found.collect()) == sorted(_batch_silver(spark, rows + L1).collect())


# The articles below are made up for the test.
NEWS = "ticker string, event_time timestamp, year int, month int"


def articles(spark, ticker, *minutes):
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(ticker, start + dt.timedelta(minutes=m), 2026, 1)
                                  for m in minutes], NEWS)


def test_articles_two_hours_apart_are_in_different_bursts(spark):
    rows = news_bursts(articles(spark, "AAA", 0, 0, 119, 239, 240, 241)).collect()
    assert sorted((r.articles, r.session_end - r.session_start) for r in rows) == [
        (3, dt.timedelta(minutes=122)), (3, dt.timedelta(minutes=239))]


def test_bursts_match_one_pass_over_sorted_articles(spark):
    # Made-up minutes; the year has quiet weeks, busy hours and repeated instants.
    draw = random.Random(7)
    minutes = sorted(draw.choice([draw.randrange(3_000), draw.randrange(400_000)])
                     for _ in range(400))
    expected, run = [], []
    for minute in [*minutes, float("inf")]:
        if run and minute - run[-1] >= 120:
            expected.append((len(run), run[-1] - run[0] + 120))
            run = []
        run.append(minute)
    got = news_bursts(articles(spark, "AAA", *minutes)).orderBy("session_start").collect()
    assert [(r.articles, (r.session_end - r.session_start) // dt.timedelta(minutes=1))
            for r in got] == [e for e in expected if e[0] >= 3]


def test_a_ticker_without_articles_left_loses_its_bursts(spark):
    root = work_folder(spark, "bursts")
    derived = NewsDerived(spark, f"{root}/news", f"{root}/derived")

    def store(rows, batch):
        full = rows.select(*(F.col(f.name) if f.name in rows.columns
                             else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in SILVER_NEWS.fields)).withColumn("day", F.lit(5))
        sinks.replace_months(spark, f"{root}/news", full, {(2026, 1)}, f"{root}/staging-{batch}")
        derived.refresh(batch, {(2026, 1)})

    store(articles(spark, "AAA", 0, 1, 2), 0)
    assert [r.ticker for r in derived.read_bursts().collect()] == ["AAA"]
    store(articles(spark, "B", 0, 1, 2), 1)
    assert [r.ticker for r in derived.read_bursts().collect()] == ["B"]


def test_rejected_quotes_follow_their_landing(spark, sf0001, monkeypatch):
    from tickerlake.operators import conform
    from tickerlake.operators.landing import current_landing
    from tickerlake.streaming import rejected

    rows = Feeds(spark, sf0001).quote_landings.where("run_date >= '2026-10'")
    day = rows.agg(F.max("run_date")).first()[0]
    bad = rows.where(F.col("run_date") == day).withColumn("close", F.lit(None).cast("double"))
    # Made up: a landing that spans two batches, then one of the same day without invalid rows.
    clean = bad.withColumns({c: F.lit(1.0) for c in ("open", "high", "low", "close", "volume")}).withColumns(
        {"ticker": F.lit("A"), "extracted_date": F.lit("2026-12-01"),
         "landed_at": F.col("landed_at") + F.expr("interval 1 day")})
    root = work_folder(spark, "rejected")
    read = rows.limit(0)
    for number, batch in enumerate([rows, bad, clean]):
        if number == 1:  # stopped before its rows are in place, then repeated
            swap_in = sinks._swap_in
            monkeypatch.setattr(sinks, "_swap_in", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
            with pytest.raises(KeyboardInterrupt):
                rejected.apply_batch(spark, root, batch, number)
            monkeypatch.setattr(sinks, "_swap_in", swap_in)
        for _ in range(2):
            rejected.apply_batch(spark, root, batch, number)
        read = read.unionByName(batch)
        expected = conform.rejected_quote_rows(current_landing(read))
        found = rejected.read_rejected(spark, root)
        assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
    assert found.where(F.col("run_date") == day).count() == 0
