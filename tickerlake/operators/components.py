"""Connected components of an undirected graph of any size.

Every round contracts the graph: each node hooks onto the first node of its
closed neighbourhood under some order, edges are rewritten to the hooked nodes,
and loops and repeats disappear. The first round orders nodes by themselves,
which collapses stars around a least node at once; later rounds alternate that
order with a fresh pseudo-random one, under which a constant share of the nodes
vanishes in expectation, so a chain of n nodes needs O(log n) rounds. The loop
ends only when no edge is left.

Hubs are safe: a node's hook is a minimum, aggregated before the shuffle, and
the edges of a hub meet their hook in a join that adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.sources import sinks


def _hooks(edges: DataFrame, round_no: int) -> DataFrame:
    """(node, hook): the first node among a node and its neighbours."""
    def rank(name):
        order = F.xxhash64(F.lit(round_no), name) if round_no % 2 else F.lit(0).cast("long")
        return F.struct(order.alias("order"), F.col(name).alias("hook"))

    ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.a", "e.b")
    first = ends.groupBy("a").agg(F.min(rank("b")).alias("n"))
    return first.select(F.col("a").alias("node"),
                        F.least("n", rank("a")).getField("hook").alias("hook"))


def connected_components(spark: SparkSession, edges: DataFrame, work: str) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b).

    ``component`` is the least node reachable. Edges may repeat, may be given
    in either direction and may be loops; rows with a NULL end are ignored.
    Intermediate tables go under ``work``, a folder all executors share.
    """
    edges = edges.select("a", "b").where("a <> b")
    edges = sinks.materialize(spark, edges, f"{work}/edges-0")
    hooks = []
    while not edges.isEmpty():
        n = len(hooks)
        hook = sinks.materialize(spark, _hooks(edges, n), f"{work}/hooks-{n}")
        hooks.append(hook)
        edges = (edges.join(hook.select(F.col("node").alias("a"), F.col("hook").alias("x")), "a")
                 .join(hook.select(F.col("node").alias("b"), F.col("hook").alias("y")), "b")
                 .where("x <> y")
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                 .distinct())
        edges = sinks.materialize(spark, edges, f"{work}/edges-{n + 1}")
    if not hooks:
        return edges.select(F.col("a").alias("node"), F.col("a").alias("component"))
    roots = hooks[-1]
    for n in range(len(hooks) - 2, -1, -1):
        later = roots.select(F.col("node").alias("hook"), F.col("hook").alias("root"))
        roots = hooks[n].join(later, "hook", "left").select(
            "node", F.coalesce("root", "hook").alias("hook"))
        roots = sinks.materialize(spark, roots, f"{work}/roots-{n}")
    if len(hooks) == 1:
        return roots.select("node", F.col("hook").alias("component"))
    least = roots.groupBy("hook").agg(F.min("node").alias("component"))
    return roots.join(least, "hook").select("node", "component")
