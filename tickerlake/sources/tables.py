"""Reading the input feeds from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.schemas import INPUT_SCHEMAS


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the feed's declared schema."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Feeds:
    """The input feeds of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_SCHEMAS:
            raise AttributeError(name)
        return read_feed(self.spark, self.folder, name)
