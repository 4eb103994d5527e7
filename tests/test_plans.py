"""Physical plan shape: built-in expressions only, top-1 before the shuffle,
filters and column pruning reaching the scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickerlake.plans import queries
from tickerlake.session import work_folder
from tickerlake.sources import scan_partitioned, write_partitioned


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_silver_plans_run_without_python_and_limit_before_shuffle(spark, sf0001):
    for df in (queries.silver_stocks_plan(spark, sf0001), queries.silver_news_plan(spark, sf0001)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "WindowGroupLimit" in plan


def test_gold_plans_use_only_builtin_expressions(spark, sf0001):
    for df in (queries.stock_analytics_plan(spark, sf0001),
               queries.news_analytics_plan(spark, sf0001),
               queries.market_events_plan(spark, sf0001)):
        assert "EvalPython" not in plan_of(df)


def test_current_landing_selection_does_not_shuffle_the_rows(spark, sf0001):
    plan = optimized_of(queries.bronze_quotes(spark, sf0001))
    assert "LeftSemi" in plan
    executed = plan_of(queries.bronze_quotes(spark, sf0001))
    assert "BroadcastHashJoin" in executed


def test_partition_filters_and_pruning_reach_the_scan(spark):
    root = work_folder(spark, "pruning")
    df = spark.range(100).select(F.col("id").alias("v"), F.lit("x").alias("pad"),
                                 F.lit(2026).alias("year"), (F.col("id") % 12 + 1).alias("month"))
    write_partitioned(df, root)
    query = scan_partitioned(spark, root).where((F.col("year") == 2026) & (F.col("month") == 3))
    plan = plan_of(query.select("v"))
    assert "PartitionFilters: [isnotnull(year" in plan or "PartitionFilters: [" in plan
    assert "month" in plan.split("PartitionFilters:")[1].split("]")[0]
    assert "ReadSchema: struct<v:bigint>" in plan


def test_sampling_limits_each_task_before_the_shuffle(spark, sf0001):
    from tickerlake.plans import analytics
    plan = plan_of(analytics.sample_headlines_per_ticker(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_same_day_join_shuffles_the_bars_once(spark, sf0001):
    # Small test tables would be broadcast; the shuffle plan is the one used at scale.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = queries.market_events_plan(spark, sf0001)
        events.collect()
        final = events._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "isFinalPlan=true" in final
    assert "ReusedExchange" in final
