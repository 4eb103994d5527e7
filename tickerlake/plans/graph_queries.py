"""Named queries over the co-mention graph of live news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators import graph
from tickerlake.plans.analytics import _valid_live_news
from tickerlake.session import work_folder


def comention_components(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers grouped into clusters linked by shared stories."""
    links = graph.memberships(_valid_live_news(spark, folder))
    return graph.linked_components(spark, links, work_folder(spark, "comention_components"))


def comention_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Random-walk centrality of tickers in the weighted co-mention graph."""
    links = graph.memberships(_valid_live_news(spark, folder))
    return graph.random_walk_rank(spark, links, work_folder(spark, "comention_rank"))
