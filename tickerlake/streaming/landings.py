"""Structured Streaming maintenance of the silver tables from landing files.

Landings stream in as files (``readStream`` with a declared schema). Each
micro-batch is applied with ``foreachBatch``:

1. the batch's validated rows are written to ``store/batch=<id>``, and its
   latest landing time per run date to ``marks/batch=<id>`` (a replayed batch
   overwrites its own folders, so a restart never doubles rows);
2. a run date's current landing is the one with the greatest landing time
   over all marks; rows of earlier landings stop counting, whatever order the
   files arrive in;
3. the batch's run dates are merged into the table, and only the year/month
   partitions holding their keys are rewritten. A row of any other run date that
   won before is still the best of those dates, so the store is searched for older
   versions only where the winner's own landing was replaced.

The streaming checkpoint records which files were applied, so a stopped
stream resumes where it left off; late rows are never dropped. A replayed batch
first finishes a swap that was stopped, and reports the months that its first
attempt rewrote too, so tables derived from silver miss none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions import calendar_parts, utc_date
from tickerlake.operators import conform
from tickerlake.operators.dedupe import dedupe_news, dedupe_quotes
from tickerlake.plans import layers
from tickerlake.schemas import NEWS_LANDINGS, QUOTE_LANDINGS, SILVER_NEWS_COLUMNS, SILVER_STOCKS_COLUMNS
from tickerlake.sources import sinks

RUN_DATE = "run_date"
QUOTE_STORE_COLUMNS = SILVER_STOCKS_COLUMNS + [RUN_DATE]
NEWS_STORE_COLUMNS = SILVER_NEWS_COLUMNS + [RUN_DATE]


class StreamTables:
    """Folders of one streamed silver table: store, marks, table, staging."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.store = f"{self.root}/store"
        self.marks = f"{self.root}/marks"
        self.table = f"{self.root}/table"
        self.staging = f"{self.root}/staging"


def _months(df: DataFrame) -> list[tuple[int, int]]:
    return [(r[0], r[1]) for r in df.select("year", "month").distinct().collect()]


def _in_months(months):
    cond = F.lit(False)
    for year, month in months:
        cond = cond | ((F.col("year") == year) & (F.col("month") == month))
    return cond


def _replace_months(spark: SparkSession, tables: StreamTables, rows: DataFrame, batch_id: int,
                    columns: list[str], months) -> set[tuple[int, int]]:
    """Swap months of the table; returns them with those of a stopped attempt."""
    known = sinks.remember_months(spark, f"{tables.root}/months/{batch_id}", set(months))
    sinks.replace_months(spark, tables.table, rows.select(*columns), set(months),
                         f"{tables.staging}/batch={batch_id}")
    return known


def _record_batch(spark: SparkSession, tables: StreamTables, batch: DataFrame, valid: DataFrame,
                  batch_id: int, run_col: str) -> tuple[list[str], DataFrame, DataFrame, DataFrame]:
    """Store the batch's valid rows and landing marks; return its run dates, their stored
    rows, the whole store and the current-landing marks over every batch so far."""
    sinks.finish_swap(spark, tables.table)
    marks = batch.groupBy(F.col(run_col).alias(RUN_DATE)).agg(F.max("landed_at").alias("landed_at"))
    marks = sinks.materialize(spark, marks, f"{tables.marks}/batch={batch_id}")
    valid.write.mode("overwrite").parquet(f"{tables.store}/batch={batch_id}")
    dates = [r[0] for r in marks.select(RUN_DATE).collect()]
    stored_marks = spark.read.parquet(tables.marks)
    all_marks = stored_marks.groupBy(RUN_DATE).agg(F.max("landed_at").alias("landed_at"))
    store = spark.read.parquet(tables.store)
    # The marks tell which batches hold rows of these run dates; no other folder is read.
    in_dates = F.col(RUN_DATE).isin(dates)
    batches = [r[0] for r in stored_marks.where(in_dates).select("batch").distinct().collect()]
    of_dates = store.where(F.col("batch").isin(batches) & in_dates)
    return dates, of_dates.drop("batch"), store.drop("batch"), all_marks


def _merge_dates(spark: SparkSession, tables: StreamTables, dates: list[str], of_dates: DataFrame,
                 store: DataFrame, marks: DataFrame, keys: list[str], columns: list[str],
                 batch_id: int) -> tuple[DataFrame, set[tuple[int, int]]]:
    """Every row that can win in the months that ``dates`` touch, and those months.

    Of each key, these are the current rows of ``dates`` and the best row of all others.
    """
    landings = marks.withColumnRenamed("landed_at", "ingestion_timestamp")
    landing = [RUN_DATE, "ingestion_timestamp"]
    in_dates = F.coalesce(F.col(RUN_DATE).isin(dates), F.lit(False))
    rows = of_dates.join(landings, landing, "left_semi").select(*columns)
    months = set(_months(of_dates))
    if not sinks.is_committed(spark, tables.table):
        return rows, months
    table = sinks.read_partitioned(spark, tables.table, columns)
    if "event_date" not in keys:
        # A key without a day can have its row in a month that none of its new rows belongs to.
        months |= set(_months(table.where(~_in_months(months)).join(
            of_dates.select(*keys).distinct(), keys, "left_semi")))
    # Stored, their size is known, so a few keys don't make Spark shuffle the store.
    replaced = sinks.materialize(spark, table.where(F.col(RUN_DATE).isin(dates)).join(
        landings, landing, "left_anti").select(*keys).dropna(), f"{tables.staging}/replaced={batch_id}")
    if not replaced.isEmpty():
        older = sinks.materialize(spark, store.where(~in_dates).join(landings, landing, "left_semi").join(
            replaced, keys, "left_semi").select(*columns), f"{tables.staging}/older={batch_id}")
        months |= set(_months(older))
        rows = rows.unionByName(older)
    return table.where(_in_months(months) & ~in_dates).unionByName(rows), months


def apply_quote_batch(spark: SparkSession, tables: StreamTables, batch: DataFrame,
                      batch_id: int) -> set[tuple[int, int]]:
    """Fold one micro-batch of quote landing rows into the silver price table;
    returns the (year, month) partitions it rewrote."""
    stamped = conform.stamp_lineage(batch, conform.LIVE_SOURCE, F.col("landed_at"))
    valid = layers.valid_quotes(stamped).select(*QUOTE_STORE_COLUMNS)
    dates, of_dates, store, marks = _record_batch(spark, tables, batch, valid, batch_id, "run_date")
    if not dates:
        return set()
    rows, months = _merge_dates(spark, tables, dates, of_dates, store, marks,
                                ["ticker", "event_date"], QUOTE_STORE_COLUMNS, batch_id)
    if not months:
        return months
    return _replace_months(spark, tables, dedupe_quotes(rows, SILVER_STOCKS_COLUMNS), batch_id,
                           QUOTE_STORE_COLUMNS, months)


def live_news_valid(batch: DataFrame) -> DataFrame:
    """Validated live news rows of a landing batch, with their run date."""
    stamped = conform.stamp_lineage(batch, conform.LIVE_SOURCE, F.col("landed_at"))
    rows = conform.valid_news(conform.live_news_rows(stamped, "ingestion_timestamp",
                                                     keep=("scraped_date",)))
    return (rows.withColumns(calendar_parts(utc_date(F.col("event_time"))))
            .withColumnRenamed("scraped_date", RUN_DATE)
            .select(*NEWS_STORE_COLUMNS))


def apply_news_batch(spark: SparkSession, tables: StreamTables, batch: DataFrame,
                     batch_id: int) -> set[tuple[int, int]]:
    """Fold one micro-batch of live news landing rows into the silver news table;
    returns the (year, month) partitions it rewrote."""
    valid = live_news_valid(batch)
    dates, of_dates, store, marks = _record_batch(spark, tables, batch, valid, batch_id, "scraped_date")
    if not dates:
        return set()
    rows, months = _merge_dates(spark, tables, dates, of_dates, store, marks, ["news_id"],
                                NEWS_STORE_COLUMNS, batch_id)
    if not months:
        return months
    return _replace_months(spark, tables, dedupe_news(rows, NEWS_STORE_COLUMNS), batch_id,
                           NEWS_STORE_COLUMNS, months)


def run_stream(spark: SparkSession, source: DataFrame,
               apply: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run a foreachBatch stream over everything available now, then stop."""
    query = (source.writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


AfterBatch = Callable[[int, set[tuple[int, int]]], None]


def stream_quotes(spark: SparkSession, source_dir: str, root: str, files_per_batch: int = 8,
                  after_batch: AfterBatch | None = None) -> DataFrame:
    """Stream quote landing files into the silver price table; returns the table.

    ``after_batch(batch_id, months)`` runs after each batch, with the months it
    rewrote, so tables derived from silver can be refreshed incrementally.
    """
    tables = StreamTables(root)
    source = (spark.readStream.schema(QUOTE_LANDINGS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def apply(df: DataFrame, batch_id: int) -> None:
        months = apply_quote_batch(spark, tables, df, batch_id)
        if after_batch is not None and months:
            after_batch(batch_id, months)

    run_stream(spark, source, apply, f"{tables.root}/_checkpoint")
    return sinks.read_partitioned(spark, tables.table, SILVER_STOCKS_COLUMNS)


def stream_news(spark: SparkSession, source_dir: str, root: str, files_per_batch: int = 8,
                after_batch: AfterBatch | None = None) -> DataFrame:
    """Stream live news landing files into the live silver news table."""
    tables = StreamTables(root)
    source = (spark.readStream.schema(NEWS_LANDINGS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def apply(df: DataFrame, batch_id: int) -> None:
        months = apply_news_batch(spark, tables, df, batch_id)
        if after_batch is not None and months:
            after_batch(batch_id, months)

    run_stream(spark, source, apply, f"{tables.root}/_checkpoint")
    return sinks.read_partitioned(spark, tables.table, SILVER_NEWS_COLUMNS)
