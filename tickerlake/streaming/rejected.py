"""The quarantine of invalid quote rows, kept current as landings stream in.

The state is one folder per run date. It holds the rejected rows of the run date's current
landing and a mark of that landing, which stays when nothing was rejected. A batch
reads and replaces only the folders of its own run dates, so its work doesn't grow with
the history. Rows remember their batch: when a stopped batch is repeated, they are not
doubled, and a landing that spans several batches keeps the rows of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import conform
from tickerlake.operators.landing import current_landing
from tickerlake.schemas import QUOTE_LANDINGS, struct_of
from tickerlake.sources import sinks
from tickerlake.streaming.landings import run_stream

REJECTED = struct_of("run_date string, landed_at timestamp, ticker string, extracted_date string, reason string")
# A row without a reason marks the current landing.
STATE = struct_of("run_date string, landed_at timestamp, ticker string, extracted_date string, "
                  "reason string, batch bigint, date string")


def _read_state(spark: SparkSession, root: str) -> DataFrame:
    if not sinks.is_committed(spark, root):
        return spark.createDataFrame([], STATE)
    return sinks.read_committed(spark, root, STATE)


def apply_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Replace the state of the run dates in a batch of landed quote rows."""
    state = f"{root}/state"
    sinks.finish_swap(spark, state)
    marks = batch.groupBy("run_date").agg(F.max("landed_at").alias("landed_at"))
    dates = [row["run_date"] for row in marks.select("run_date").collect()]
    if not dates:
        return
    rows = conform.rejected_quote_rows(batch).unionByName(marks, allowMissingColumns=True)
    fresh = rows.withColumns({"batch": F.lit(batch_id).cast("long"), "date": F.col("run_date")})
    stored = _read_state(spark, state).where(F.col("date").isin(dates) & (F.col("batch") != batch_id))
    current = current_landing(stored.unionByName(fresh))
    sinks.replace_partition_set(spark, state, current, ["date"], set(), f"{root}/staging/{batch_id}")


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """The rejected rows of every run date's current landing."""
    state = f"{root}/state"
    sinks.finish_swap(spark, state)
    return _read_state(spark, state).where(F.col("reason").isNotNull()).select(*REJECTED.names)


def stream_rejected_quotes(spark: SparkSession, source_dir: str, root: str,
                           files_per_batch: int = 8) -> DataFrame:
    """Stream quote landing files into the quarantine at ``root``; returns its rows."""
    source = (spark.readStream.schema(QUOTE_LANDINGS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    run_stream(spark, source, lambda df, batch_id: apply_batch(spark, root, df, batch_id),
               f"{root}/_checkpoint")
    return read_rejected(spark, root)
