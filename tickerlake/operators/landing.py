"""Selecting the current landing of each run date, and size-checked broadcasts.

A run date can be landed more than once; each landing replaces the earlier
one. The current landing of a run date is the set of rows whose landing time
equals the greatest landing time of that run date.

The plan computes one (run date, latest landing time) row per run date with a
map-side partial aggregate, then keeps the matching rows with a left-semi
join. The marks table grows with the number of run dates (one row per day of
history), not with the data, so it is broadcast when its size checks out and
the big side is never shuffled; beyond the bound the join falls back to a
shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a side only when it has at most this many rows.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only after counting it; otherwise leave it.

    The count runs on the cluster (a partial aggregate), so nothing but one
    number reaches the Spark driver.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def current_landing(df: DataFrame, group_col: str = "run_date",
                    time_col: str = "landed_at",
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Rows of the latest landing of each ``group_col`` value."""
    marks = df.groupBy(group_col).agg(F.max(time_col).alias(time_col))
    marks = broadcast_if_small(marks, max_broadcast_rows)
    return df.join(marks, [group_col, time_col], "left_semi")
