"""Streaming landing of raw news responses.

Each micro-batch of responses is flattened and its invalid responses are
quarantined; both outputs are written to folders named after the batch id, so
a replayed batch replaces its own output and a restart never doubles rows.
Invalid responses never fail the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators.payloads import flatten_articles, quarantined_payloads
from tickerlake.schemas import LANDED_NEWS_COLUMNS, NEWS_PAYLOADS
from tickerlake.streaming.landings import run_stream


def stream_payloads(spark: SparkSession, source_dir: str, root: str,
                    files_per_batch: int = 8) -> tuple[DataFrame, DataFrame]:
    """Land every response file under ``source_dir``; returns (landed, quarantined)."""
    root = root.rstrip("/")
    source = (spark.readStream.schema(NEWS_PAYLOADS)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))

    def apply(batch: DataFrame, batch_id: int) -> None:
        quarantined_payloads(batch).write.mode("overwrite").parquet(
            f"{root}/quarantine/batch={batch_id}")
        flatten_articles(batch).write.mode("overwrite").parquet(f"{root}/landed/batch={batch_id}")

    run_stream(spark, source, apply, f"{root}/_checkpoint")
    landed = spark.read.parquet(f"{root}/landed").select(*LANDED_NEWS_COLUMNS)
    quarantine = spark.read.parquet(f"{root}/quarantine").select(
        "response_id", "run_date", "stock", "body")
    return landed, quarantine
