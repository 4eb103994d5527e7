"""What was known when: bar versions with their time spans, and versions of articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.dedupe import latest_first_order

BAR = ["ticker", "event_date"]
BAR_VALUES = ["event_time", "open_price", "high_price", "low_price", "close_price", "volume",
              "dividends", "stock_splits", "ingestion_timestamp"]
ARTICLE_VERSION = ["news_id", "title", "summary", "event_time", "provider", "canonical_url", "thumbnail"]


def landing_spans(landings: DataFrame) -> DataFrame:
    """(run_date, landed_at, replaced_at): when the next landing of the run date came, or NULL."""
    following = F.lead("landed_at").over(Window.partitionBy("run_date").orderBy("landed_at"))
    return landings.select("run_date", "landed_at").distinct().withColumn("replaced_at", following)


def bar_versions(quotes: DataFrame, landings: DataFrame) -> DataFrame:
    """Every version of each bar with the time [known_from, known_to) in which it was current.

    ``quotes`` are the validated rows of all ``landings``, those replaced since included. A
    delivery counts from its landing until the run date is landed again. At each of these
    moments the bar is the delivery that wins under the keep-latest rule among those that
    count, or there is none. Equal versions that follow each other become one.
    """
    # Equal rows share a rank, so it doesn't matter which of them stops counting first.
    rank = F.dense_rank().over(Window.partitionBy(*BAR).orderBy(
        *latest_first_order(BAR_VALUES, "ingestion_timestamp", BAR)))
    deliveries = (quotes.withColumn("landed_at", F.col("ingestion_timestamp"))
                  .join(landing_spans(landings), ["run_date", "landed_at"])
                  .withColumn("rank", rank)
                  .select(*BAR, "landed_at", "replaced_at", F.struct("rank", *BAR_VALUES).alias("version"))
                  .distinct())
    bars = deliveries.groupBy(*BAR).agg(
        F.collect_list(F.struct("landed_at", "replaced_at", "version")).alias("all"),
        F.collect_set("landed_at").alias("landed"), F.collect_set("replaced_at").alias("replaced"))

    def current(moment):
        counting = F.filter("all", lambda d: (d["landed_at"] <= moment) & (
            d["replaced_at"].isNull() | (d["replaced_at"] > moment)))
        return F.struct(moment.alias("known_from"),
                        F.array_min(F.transform(counting, lambda d: d["version"])).alias("version"))

    moments = bars.select(*BAR, F.explode(F.transform(F.array_union("landed", "replaced"), current)).alias("at"))
    series = Window.partitionBy(*BAR).orderBy("known_from")
    steps = moments.select(*BAR, "at.known_from", "at.version")
    changed = ~F.col("version.rank").eqNullSafe(F.lag("version.rank").over(series))
    spans = steps.withColumn("changed", changed).where("changed").withColumn(
        "known_to", F.lead("known_from").over(series))
    return spans.where(F.col("version").isNotNull()).select(
        *BAR, *(F.col(f"version.{c}").alias(c) for c in BAR_VALUES), "known_from", "known_to")


def article_versions(news: DataFrame) -> DataFrame:
    """One row per version of an article, with the tickers and landings it was seen in.

    ``news`` are validated live rows with ``scraped_date`` and ``landed_at``; those without an
    article id are left out. Such tables can be merged (see ``merge_article_versions``).
    """
    return news.where(F.col("news_id").isNotNull()).groupBy(*ARTICLE_VERSION).agg(
        F.collect_set("ticker").alias("tickers"),
        F.collect_set(F.struct(F.col("scraped_date").alias("run_date"), "landed_at")).alias("landings"))


def merge_article_versions(*tables: DataFrame) -> DataFrame:
    """The versions of all ``tables``, as if their landings had been read together."""
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    return rows.groupBy(*ARTICLE_VERSION).agg(
        *(F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("tickers", "landings")))


def describe_article_versions(versions: DataFrame) -> DataFrame:
    """Sorted tickers and run dates, the number of landings and when the first and last came."""
    landed = F.transform("landings", lambda landing: landing["landed_at"])
    return versions.select(
        *ARTICLE_VERSION, F.array_sort("tickers").alias("tickers"),
        F.array_sort(F.array_distinct(F.transform("landings", lambda landing: landing["run_date"]))).alias("run_dates"),
        F.size("landings").cast("long").alias("landings"),
        F.array_min(landed).alias("first_landed_at"), F.array_max(landed).alias("last_landed_at"))
