"""Keep-latest deduplication.

One helper keeps the first row per key under a total order. The order is
spelled out completely (latest ingestion first, then every remaining output
column ascending with NULLs last), so the winner never depends on input order
or partitioning. Spark orders NaN above every number, which is the rule the
tables use.

The plan is ``row_number() == 1`` over a window, which Spark turns into a
``WindowGroupLimit``: each task keeps only its local winner per key before the
shuffle, so a key repeated many times costs one row per task in the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(window))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def latest_first_order(columns: Sequence[str], latest_col: str,
                       keys: Sequence[str]) -> list[Column]:
    """Latest ``latest_col`` first, then the other columns ascending, NULLs last."""
    rest = [c for c in columns if c not in (latest_col, *keys)]
    return [F.col(latest_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def keep_latest(df: DataFrame, keys: Sequence[str], latest_col: str = "ingestion_timestamp",
                tie_columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the latest ``latest_col``, ties to the smallest values."""
    columns = list(tie_columns) if tie_columns is not None else df.columns
    return keep_first(df, keys, latest_first_order(columns, latest_col, keys))


def dedupe_quotes(quotes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One bar per (ticker, event_date): a revised delivery replaces the earlier."""
    return keep_latest(quotes, ["ticker", "event_date"], "ingestion_timestamp", columns)


def dedupe_news(news: DataFrame, columns: Sequence[str],
                keys: Sequence[str] = ("news_id",)) -> DataFrame:
    """One row per article id (or per ``keys``); rows without an id all stay.

    Rows with a NULL id never enter the window: they would otherwise form one
    giant window partition on a single task.
    """
    with_id = news.where(F.col("news_id").isNotNull())
    without_id = news.where(F.col("news_id").isNull())
    order_columns = ["ticker", "title"] + [c for c in columns if c not in ("ticker", "title")]
    winners = keep_latest(with_id, list(keys), "ingestion_timestamp", order_columns)
    return winners.unionByName(without_id)


def latest_bar_per_ticker(history: DataFrame) -> DataFrame:
    """Per (run_date, ticker): the newest bar; ties to greater volume, then close."""
    order = [F.col("bar_time").desc(), F.col("volume").desc_nulls_last(),
             F.col("close").desc_nulls_last()]
    rest = [c for c in history.columns
            if c not in ("run_date", "ticker", "bar_time", "volume", "close")]
    order += [F.col(c).asc_nulls_last() for c in rest]
    return keep_first(history, ["run_date", "ticker"], order)
