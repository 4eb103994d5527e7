"""Column helpers: time parsing, ticker and text conformance, price metrics."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from tickerlake.functions import (
    day_status, local_date, normalize_ticker, parse_instant, price_change,
    price_change_percent, trading_range, trim_spaces, utc_date, utc_day_text,
)

UTC = dt.timezone.utc


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


def test_parse_instant_accepts_iso_forms(spark):
    cases = {
        "2024-01-05": dt.datetime(2024, 1, 5, tzinfo=UTC),
        "2024-01-05T10:00:00Z": dt.datetime(2024, 1, 5, 10, tzinfo=UTC),
        "2024-01-05 10:00:00": dt.datetime(2024, 1, 5, 10, tzinfo=UTC),
        "2024-01-05T10:00:00.123Z": dt.datetime(2024, 1, 5, 10, 0, 0, 123000, tzinfo=UTC),
        "2024-01-05 10:00:00+05:30": dt.datetime(2024, 1, 5, 4, 30, tzinfo=UTC),
        "2020-06-05 22:30:54-04:00": dt.datetime(2020, 6, 6, 2, 30, 54, tzinfo=UTC),
        "2024-01-05Z": dt.datetime(2024, 1, 5, tzinfo=UTC),
        "2024-01-05+02:00": dt.datetime(2024, 1, 4, 22, tzinfo=UTC),
        "2024-01-05T10:00:00.5-01:00": dt.datetime(2024, 1, 5, 11, 0, 0, 500000, tzinfo=UTC),
    }
    for text, expected in cases.items():
        got = _one(spark, F.unix_micros(parse_instant(F.col("v"))), text)
        assert got == int(expected.timestamp() * 1_000_000), text


def test_parse_instant_rejects_other_text(spark):
    for text in ["2020", "01/05/2024 10:00", "junk", "", "NaT", "Invalid Date", "N/A",
                 "2024/01/05", "2024-01-05T10:00:00+0530", "2024-01-05T10:00Z", "2024-02-30",
                 " 2024-01-05", "2024-01-05 ", None]:
        assert _one(spark, parse_instant(F.col("v")), text) is None, text


def test_parsing_does_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/Los_Angeles", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.createDataFrame([("2024-01-05 23:30:00",)], "v string").select(
                F.unix_micros(parse_instant(F.col("v"))).alias("m"),
                utc_date(parse_instant(F.col("v"))).alias("d")).first()
            results.append((row.m, row.d))
        assert len(set(results)) == 1
        assert results[0][1] == dt.date(2024, 1, 5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_utc_day_text_moves_evening_new_york_to_next_day(spark):
    assert _one(spark, utc_day_text(F.col("v")), "2020-06-05 22:30:54-04:00") == "2020-06-06"
    assert _one(spark, utc_day_text(F.col("v")), "junk") is None


def test_local_date_uses_the_bar_zone(spark):
    df = spark.createDataFrame(
        [("2025-09-26T04:00:00Z", "America/New_York"), ("2025-09-25T16:30:00Z", "Asia/Hong_Kong")],
        "t string, tz string")
    rows = df.select(local_date(parse_instant(F.col("t")), F.col("tz")).alias("d")).collect()
    assert [r.d for r in rows] == [dt.date(2025, 9, 26), dt.date(2025, 9, 26)]


def test_ticker_and_text_trimming(spark):
    assert _one(spark, normalize_ticker(F.col("v")), " abc.ns ") == "ABC.NS"
    assert _one(spark, normalize_ticker(F.col("v")), "\tabc") == "\tABC"
    assert _one(spark, trim_spaces(F.col("v")), "\tTitle\t") == "\tTitle\t"
    assert _one(spark, trim_spaces(F.col("v")), "   ") == ""


def _metrics(spark, open_, close, high=None, low=None):
    df = spark.createDataFrame([(open_, close, high, low)], "o double, c double, h double, l double")
    return df.select(price_change(F.col("o"), F.col("c")).alias("change"),
                     price_change_percent(F.col("o"), F.col("c")).alias("pct"),
                     trading_range(F.col("h"), F.col("l")).alias("range"),
                     day_status(F.col("o"), F.col("c")).alias("status")).first()


def test_price_metrics_edge_cases(spark):
    tiny = _metrics(spark, 10.000, 10.001)
    assert tiny.change == 0.0 and tiny.status == "GAIN"
    zero = _metrics(spark, 0.0, 5.0)
    assert zero.pct is None and zero.change == 5.0
    negative_zero = _metrics(spark, -0.0, 5.0)
    assert negative_zero.pct is None
    flat = _metrics(spark, 3.0, 3.0)
    assert flat.status == "NO_CHANGE" and flat.pct == 0.0
    nan_close = _metrics(spark, 3.0, float("nan"))
    assert nan_close.status == "GAIN" and math.isnan(nan_close.change) and math.isnan(nan_close.pct)
    assert _metrics(spark, 307.53, 310.03, 312.0, 306.25).change == 2.5
    assert _metrics(spark, 0.0, 1.005).change == 1.01
    sample = _metrics(spark, 307.58, 310.03)
    assert (sample.change, sample.pct) == (2.45, 0.8)


def test_instant_with_trailing_newline_is_no_instant(spark):
    rows = spark.createDataFrame([("2025-01-02",), ("2025-01-02\n",)], "t string")
    assert [r.d is None for r in rows.select(parse_instant(F.col("t")).alias("d")).collect()] == [
        False, True]
