"""Figures that Spark keeps about the steps of a finished query."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _total(df: DataFrame, metric: str, nodes: str = "") -> int:
    """Run ``df``; the sum of a metric over its steps whose class name starts with ``nodes``."""
    df.collect()

    def within(plan) -> int:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return within(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return within(plan.plan())
        size = plan.metrics().get(metric)
        children = plan.children()
        return (size.get().value() if size.isDefined() and kind.startswith(nodes) else 0) + sum(
            within(children.apply(i)) for i in range(children.size()))

    return within(df._jdf.queryExecution().executedPlan())


def exchanged_bytes(df: DataFrame) -> int:
    """Run ``df``; how many bytes its shuffles and broadcasts held, before compression."""
    return _total(df, "dataSize")


def scanned_rows(df: DataFrame) -> int:
    """Run ``df``; how many rows it read from files."""
    return _total(df, "numOutputRows", "FileSourceScan")
