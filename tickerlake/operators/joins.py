"""Joins between daily bars and news.

Same-day join
    Each bar pairs with every article of its ticker and UTC day; a bar without
    news keeps one row with NULL article fields. Written as a left outer
    join, all articles of a hot ticker-day would be buffered behind its one
    bar in a single task, and adaptive execution cannot split the
    non-preserved side of an outer join. So the plan is an inner join (whose
    skewed side adaptive execution may split) plus the bars that have no
    news, found with an anti join against the de-duplicated news keys (one
    row per ticker-day after a map-side aggregate).

Next-bar join
    Attaches each article to the first bar on or after its day. The as-of
    search runs on distinct (ticker, day) keys only - bounded by calendar days
    per ticker, not by article volume - and the result is joined back to the
    articles with an ordinary equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_same_day(bars: DataFrame, news: DataFrame, keys: Sequence[str],
                  news_columns: Sequence[str]) -> DataFrame:
    """Bars x same-key news; a bar without news keeps NULL news columns.

    ``bars`` must be unique on ``keys``. Output columns: bars' columns, then
    ``news_columns``.
    """
    keys = list(keys)
    news = news.select(*keys, *news_columns)
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    # Both joins read the same keyed bars, so Spark shuffles them once and
    # reuses the exchange; a bar with a NULL key can match nothing.
    keyed = bars.where(has_keys)
    matched = keyed.join(news, keys, "inner")
    news_keys = news.select(*keys).distinct()
    quiet = (keyed.join(news_keys, keys, "left_anti")
             .unionByName(bars.where(~has_keys))
             .withColumns({c: F.lit(None).cast(news.schema[c].dataType) for c in news_columns}))
    return matched.unionByName(quiet)


def next_bar_dates(bar_days: DataFrame, item_days: DataFrame) -> DataFrame:
    """For each distinct (ticker, day) of ``item_days``: the least bar day on or
    after it for the same ticker (``bar_date``, NULL when none).

    Both inputs hold columns ``ticker`` and ``day``. The window runs per ticker
    over distinct days, so its partitions are bounded by the calendar.
    """
    bars = bar_days.select("ticker", "day").distinct().withColumn("_is_bar", F.lit(1))
    items = item_days.select("ticker", "day").distinct().withColumn("_is_bar", F.lit(0))
    # From the last day back, bars before items of the same day: a running minimum
    # then holds the first bar "on or after", that day included.
    both = bars.unionByName(items)
    ahead = (Window.partitionBy("ticker").orderBy(F.desc("day"), F.desc("_is_bar"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bar_day = F.when(F.col("_is_bar") == 1, F.col("day"))
    return (both.withColumn("bar_date", F.min(bar_day).over(ahead))
            .where(F.col("_is_bar") == 0)
            .select("ticker", "day", "bar_date"))
