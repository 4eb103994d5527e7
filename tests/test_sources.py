"""File scans: one-day JSON landings, keyed quote files, snapshots, type alignment."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tickerlake.operators.conform import align_types, rename_columns
from tickerlake.schemas import LANDED_QUOTE
from tickerlake.sources import scan_json_day, scan_keyed_quotes, scan_snapshots, write_snapshots
from tickerlake.session import work_folder

# Landing files below are made up for the test: an indented JSON array per
# run date, as a quote service client would save it, and an empty array.
ARRAY_DAY = """[
    {"run_date": "2026-08-18", "ticker": "AAPL", "open": 307.53, "high": 312.0,
     "low": 306.25, "close": 310.03, "volume": 1000.0, "dividends": 0.0,
     "stock_splits": 0.0, "extracted_date": "2026-08-18"},
    {"run_date": "2026-08-18", "ticker": "RELIANCE.NS", "open": 1.0, "high": 1.0,
     "low": 1.0, "close": NaN, "volume": 1.0, "dividends": 0.0,
     "stock_splits": 0.0, "extracted_date": "2026-08-17"}
]"""


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as handle:
        handle.write(text)


def test_one_day_array_landing_and_empty_file(spark, tmp_path):
    root = str(tmp_path)
    _write(f"{root}/date=2026-08-18/stock_prices.json", ARRAY_DAY)
    _write(f"{root}/date=2026-08-19/stock_prices.json", "[]")
    rows = scan_json_day(spark, root, "2026-08-18", LANDED_QUOTE, multi_line=True).collect()
    assert [r.ticker for r in rows] == ["AAPL", "RELIANCE.NS"]
    assert rows[1].close != rows[1].close
    empty = scan_json_day(spark, root, "2026-08-19", LANDED_QUOTE, multi_line=True)
    assert empty.count() == 0 and empty.schema == LANDED_QUOTE


def test_keyed_quote_files_on_disk(spark, tmp_path):
    # A made-up keyed quote file: ticker -> quote fields, no ticker inside.
    _write(f"{tmp_path}/keyed.json",
           '{"AAPL": {"Open": 1.5, "Close": 2.0, "Stock Splits": 0.0,'
           ' "extracted_date": "2026-06-28"},\n "NVDA": {"Open": 3.0}}')
    rows = sorted(scan_keyed_quotes(spark, str(tmp_path)).collect(), key=lambda r: r.ticker)
    assert [(r.ticker, r.open) for r in rows] == [("AAPL", 1.5), ("NVDA", 3.0)]


def test_snapshots_read_as_one_table_without_the_date(spark):
    root = work_folder(spark, "snapshots")
    df = spark.createDataFrame([("2026-01-01", 1), ("2026-01-02", 2), ("2026-01-02", 2)],
                               "date string, v long")
    write_snapshots(df, root)
    out = scan_snapshots(spark, root)
    assert out.columns == ["v"] and sorted(r.v for r in out.collect()) == [1, 2, 2]


def test_align_types_and_rename(spark):
    df = spark.createDataFrame([("1", "x")], "news_id string, Open string")
    out = rename_columns(align_types(df, {"news_id": "bigint"}), {"Open": "open_price"})
    assert out.columns == ["news_id", "open_price"]
    assert dict(out.dtypes)["news_id"] == "bigint"
    assert out.select(F.col("news_id") + 1).first()[0] == 2
