"""The daily run equals a full refresh, whenever it is stopped, and rewrites touched months only."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickerlake.plans import daily, incremental, jobs, layers, serving
from tickerlake.session import work_folder
from tickerlake.sources import Feeds
from tickerlake.sources.months import MonthTable

from test_query_laws import same_rows


@pytest.fixture(scope="module")
def feeds(spark, sf0001):
    """The landings of the last run dates, the last of them with an article that has no id."""
    tables = Feeds(spark, sf0001)
    quotes = tables.quote_landings.where(F.col("run_date") >= "2026-12-10")
    news = tables.news_landings.where(F.col("scraped_date") >= "2026-12-10")
    newest = max(quotes.agg(F.max("run_date")).first()[0], news.agg(F.max("scraped_date")).first()[0])
    nameless = news.limit(1).withColumns({"news_id": F.lit(None).cast("string"), "scraped_date": F.lit(newest),
                                          "pub_date": F.lit("2026-12-01T10:00:00Z")})
    stamp = news.where(F.col("scraped_date") == newest).agg(F.max("landed_at")).first()[0]
    news = news.unionByName(nameless.withColumn("landed_at", F.coalesce(F.lit(stamp), "landed_at")))
    archive = tables.headline_archive.where(F.col("date").startswith("2025-0"))  # few months
    return quotes, news, archive, newest


def lake_before(spark, feeds) -> str:
    quotes, news, archive, newest = feeds
    root = work_folder(spark, "daily")
    jobs.refresh_all(spark, root, quotes.where(F.col("run_date") < newest),
                     news.where(F.col("scraped_date") < newest), archive)
    return root


def assert_equal_lakes(spark, root: str, expected: str) -> None:
    for name, read in jobs.REFRESH_TABLES.items():
        assert same_rows(read(spark, jobs.Lake(root)), read(spark, jobs.Lake(expected))), name


@pytest.fixture(scope="module")
def whole(spark, feeds):
    root = work_folder(spark, "whole")
    jobs.refresh_all(spark, root, *feeds[:3])
    return root


def test_a_daily_run_equals_a_full_refresh(spark, feeds, whole):
    quotes, news, _, newest = feeds
    root = lake_before(spark, feeds)
    counts = {n: read(spark, jobs.Lake(root)).count() for n, read in jobs.REFRESH_TABLES.items()}
    report = {r.table_name: r for r in daily.refresh_run_date(spark, root, quotes, news, newest).collect()}
    assert_equal_lakes(spark, root, whole)
    assert {n: r.rows_before for n, r in report.items()} == counts
    for name, row in report.items():
        read = jobs.REFRESH_TABLES[name]
        assert row.rows_after == read(spark, jobs.Lake(whole)).count()
        assert row.rows_after == row.rows_before + row.rows_added - row.rows_removed
    assert report["bronze_news"].rows_added > 0 and report["silver_news"].rows_added > 0
    months = MonthTable(spark, jobs.Lake(root).silver_news, incremental.NEWS_STORED).months
    assert 0 < sum("_versions/" in folder for folder in months.values()) < len(months) / 2
    again = daily.refresh_run_date(spark, root, quotes, news, newest).collect()
    assert all(r.rows_added == r.rows_removed == 0 and r.rows_before == r.rows_after for r in again)
    assert_equal_lakes(spark, root, whole)
    serving.publish_gold(spark, root, "after_daily_run")
    assert same_rows(spark.table("after_daily_run.news_analytics"),
                     jobs.read_news_analytics(spark, jobs.Lake(whole)))


@pytest.mark.parametrize("stop", [0, 1, 3, 4])
def test_a_stopped_run_can_be_started_again(spark, feeds, whole, monkeypatch, stop):
    quotes, news, _, newest = feeds
    root = lake_before(spark, feeds)
    replace, left = MonthTable.replace, [stop]

    def stopped(self, *args, **kwargs):
        if not left[0]:
            raise KeyboardInterrupt
        left[0] -= 1
        replace(self, *args, **kwargs)

    monkeypatch.setattr(MonthTable, "replace", stopped)
    with pytest.raises(KeyboardInterrupt):
        daily.refresh_run_date(spark, root, quotes, news, newest)
    monkeypatch.undo()
    report = {r.table_name: r for r in daily.refresh_run_date(spark, root, quotes, news, newest).collect()}
    assert_equal_lakes(spark, root, whole)
    assert report["silver_news"].rows_added > 0  # compared with the lake before the first attempt


def test_a_landing_that_replaces_another_withdraws_its_rows(spark, feeds, whole):
    quotes, news, archive, newest = feeds
    earlier = F.col("landed_at") - F.expr("interval 1 hour")
    other = quotes.where(F.col("run_date") < newest).limit(5).withColumns(
        {"run_date": F.lit(newest), "extracted_date": F.lit("2026-11-05"), "landed_at": earlier})
    extra = news.where(F.col("scraped_date") < newest).limit(5).withColumns(
        {"scraped_date": F.lit(newest), "title": F.lit("Edited"), "landed_at": earlier})
    root = lake_before(spark, feeds)
    daily.refresh_run_date(spark, root, other, extra, newest)
    daily.refresh_run_date(spark, root, quotes, news, newest)
    has_quotes = quotes.where(F.col("run_date") == newest).count() > 0
    if has_quotes:  # otherwise the earlier landing of quotes still counts
        assert_equal_lakes(spark, root, whole)


def test_single_run_dates_merge_to_the_full_table(spark, feeds):
    quotes, news, archive, _ = feeds
    from tickerlake.operators import conform
    headlines = conform.clean_headlines(archive)
    root = work_folder(spark, "single")
    assert same_rows(incremental.upsert_quotes(spark, f"{root}/stocks", quotes),
                     layers.silver_stocks(layers.bronze_stocks(quotes)))
    assert same_rows(incremental.upsert_news(spark, f"{root}/news", news, headlines),
                     layers.silver_news(layers.bronze_news(news), headlines))
