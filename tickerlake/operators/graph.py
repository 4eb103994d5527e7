"""The co-mention graph of tickers: connected components and a random-walk rank.

Two tickers are linked when some article id was fetched under both; the
weight of a link is the number of such articles. The ticker-to-ticker edges
are never materialised: a story about k tickers would emit k*(k-1) pairs.
Both algorithms run on the bipartite (article, ticker) graph instead, whose
size is the number of (article, ticker) memberships.

Components link each ticker to the least ticker of each of its articles. The
rank iterates

    rank'(v) = (1 - d) / N + d * sum_u rank(u) * w(u, v) / W(u)

using sum_u rank(u) w(u, v) / W(u) = sum_{n containing v} S(n) - deg(v) rank(v) / W(v),
where S(n) = sum_{u in n} rank(u) / W(u), deg(v) counts v's multi-ticker
articles and W(v) = sum_{n containing v} (k(n) - 1). Each iteration is two
aggregations over the memberships; the small per-ticker vectors are stored
between iterations, cutting lineage.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.components import connected_components
from tickerlake.operators.landing import broadcast_if_small
from tickerlake.sources import sinks


def memberships(rows: DataFrame) -> DataFrame:
    """Distinct (news_id, ticker) of articles seen under at least two tickers."""
    pairs = rows.where(F.col("news_id").isNotNull()).select("news_id", "ticker").distinct()
    sizes = pairs.groupBy("news_id").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2)
    return pairs.join(sizes, "news_id")


def linked_components(spark: SparkSession, links: DataFrame, work: str) -> DataFrame:
    """(ticker, component, size): component is the least ticker reachable.

    Each article links its tickers to the least of them, one edge per
    membership, which connects the same tickers as all pairs would.
    """
    links = sinks.materialize(spark, links.select("news_id", "ticker"), f"{work}/links")
    least = links.groupBy("news_id").agg(F.min("ticker").alias("b"))
    edges = links.join(least, "news_id").select(F.col("ticker").alias("a"), "b").distinct()
    labels = sinks.materialize(spark, connected_components(spark, edges, work),
                               f"{work}/labels")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("ticker"), "component", "size"))


def random_walk_rank(spark: SparkSession, links: DataFrame, work: str, damping: float = 0.85,
                     tolerance: float = 1e-9, check_every: int = 4) -> DataFrame:
    """(ticker, rank) on the weighted co-mention graph; ranks sum to 1.

    Iterates until the largest change of a rank between checks is below
    ``tolerance``. The per-ticker vectors hold one row per linked ticker and
    are broadcast when that count passes the size check.
    """
    links = sinks.materialize(spark, links.select("news_id", "ticker", "k"), f"{work}/links")
    nodes = (links.groupBy("ticker")
             .agg(F.sum(F.col("k") - 1).cast("double").alias("w"),
                  F.count(F.lit(1)).cast("double").alias("deg")))
    nodes = sinks.materialize(spark, nodes, f"{work}/nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("ticker", F.col("w").alias("rank"))
    small = broadcast_if_small(nodes) is not nodes
    rank = sinks.materialize(spark, nodes.select("ticker", F.lit(1.0 / n).alias("rank"), "w",
                                                 "deg"), f"{work}/rank-0")
    previous = rank
    for round_no in itertools.count(1):
        share = rank.select("ticker", (F.col("rank") / F.col("w")).alias("s"))
        share = F.broadcast(share) if small else share
        per_story = (links.join(share, "ticker")
                     .groupBy("news_id").agg(F.sum("s").alias("story")))
        received = (links.join(per_story, "news_id")
                    .groupBy("ticker").agg(F.sum("story").alias("total")))
        fresh = (rank.join(received, "ticker")
                 .select("ticker",
                         (F.lit((1 - damping) / n) + F.lit(damping) * (
                             F.col("total") - F.col("deg") * F.col("rank") / F.col("w")))
                         .alias("rank"), "w", "deg"))
        rank = sinks.materialize(spark, fresh, f"{work}/rank-{round_no}")
        if round_no % check_every == 0:
            delta = (rank.join(previous.select("ticker", F.col("rank").alias("old")), "ticker")
                     .agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0])
            previous = rank
            if delta is not None and delta < tolerance:
                break
    total = rank.agg(F.sum("rank")).first()[0]
    return rank.select("ticker", (F.col("rank") / F.lit(total)).alias("rank"))
