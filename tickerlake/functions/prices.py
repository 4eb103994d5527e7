"""Daily price metrics.

All metrics use the bar's own open and close, not the previous close.
Rounding is to two decimals, half away from zero, on the decimal text of the
double (Spark's ``round``), so 1.005 rounds to 1.01. NaN propagates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_change(open_: Column, close: Column) -> Column:
    """close - open, rounded to cents."""
    return F.round(close - open_, 2)


def price_change_percent(open_: Column, close: Column) -> Column:
    """Percent move from the unrounded prices; NULL when open is zero."""
    return F.when(open_ != 0, F.round((close - open_) / open_ * 100, 2))


def trading_range(high: Column, low: Column) -> Column:
    """high - low, rounded to cents."""
    return F.round(high - low, 2)


def day_status(open_: Column, close: Column) -> Column:
    """GAIN, LOSS or NO_CHANGE from the unrounded prices (NaN counts as highest)."""
    return (F.when(close > open_, F.lit("GAIN"))
            .when(close < open_, F.lit("LOSS"))
            .otherwise(F.lit("NO_CHANGE")))
