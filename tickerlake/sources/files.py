"""File scans: CSV exports, JSON landings, Parquet layers and file manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.schemas import KEYED_QUOTE

# The quotes of a body stay JSON text, so one odd field spoils no other quote.
_KEYED_BODIES = "bodies array<map<string, string>>, corrupt string"


def scan_headlines_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headline CSV export: header row, quoted fields, embedded newlines.

    Every column is read as text; header names are kept as written so that
    ``normalize_headers`` can decide what they mean. A missing path raises.
    """
    return (spark.read
            .option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("inferSchema", False)
            .option("mode", "FAILFAST")
            .csv(path))


def scan_json_day(spark: SparkSession, root: str, run_date: str, schema: StructType,
                  multi_line: bool = False) -> DataFrame:
    """Read one run date's landing folder ``<root>/date=<run_date>``."""
    return scan_json_history(spark, f"{root.rstrip('/')}/date={run_date}", schema,
                             multi_line=multi_line)


def scan_json_history(spark: SparkSession, root: str, schema: StructType,
                      multi_line: bool = False) -> DataFrame:
    """Read every run date under a landing root; ``date`` comes from folder names.

    ``multi_line`` reads whole-file JSON arrays (one row per element); JSON Lines,
    which our own landing writes, can be split across tasks and is the default.
    """
    return (spark.read.schema(schema)
            .option("multiLine", multi_line)
            .option("mode", "PERMISSIVE")
            .json(root))


def parse_keyed_quotes(files: DataFrame, body_col: str = "body") -> DataFrame:
    """Turn ticker-keyed quote documents into one row per ticker key.

    A body that is not exactly one JSON object, text after its closing brace
    included, is skipped whole; ``{}`` yields no rows either. ``NaN`` literals are
    read as NaN.
    """
    # Inside an array, whatever follows the body is a second value or an error.
    wrapped = F.concat(F.lit('{"bodies": ['), body_col, F.lit("]}"))
    parsed = files.withColumn("_parsed", F.from_json(
        wrapped, _KEYED_BODIES, {"columnNameOfCorruptRecord": "corrupt", "mode": "PERMISSIVE"}))
    valid = F.col("_parsed.corrupt").isNull() & (F.size("_parsed.bodies") == 1)
    others = [c for c in files.columns if c != body_col]
    exploded = (parsed.where(valid)
                .select(*others, F.explode(F.col("_parsed.bodies")[0]).alias("ticker", "quote"))
                .select(*others, "ticker", F.from_json("quote", KEYED_QUOTE).alias("q")))
    return exploded.select(
        *others, "ticker",
        F.col("q.Open").alias("open"), F.col("q.High").alias("high"),
        F.col("q.Low").alias("low"), F.col("q.Close").alias("close"),
        F.col("q.Volume").alias("volume"), F.col("q.Dividends").alias("dividends"),
        F.col("q.`Stock Splits`").alias("stock_splits"),
        F.col("q.extracted_date").alias("extracted_date"))


def scan_keyed_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read keyed-layout quote files from disk, one row per ticker key."""
    files = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file_path"),
                     F.col("value").alias("body")))
    return parse_keyed_quotes(files)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read one Parquet file or a flat folder of them."""
    return spark.read.parquet(path)


def scan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Read all daily snapshots under ``root`` as one table, repeats included."""
    return spark.read.parquet(root).drop("date")


def scan_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Read a year/month partitioned table; partition values come from folders."""
    return spark.read.option("basePath", root).parquet(root)


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per data file of a year/month table: path, partition, size, rows.

    Counting comes from a scan of the files themselves, grouped by the hidden
    ``_metadata`` column, so it is exact and runs on the executors.
    """
    table = scan_partitioned(spark, root)
    return (table.select("year", "month",
                         F.col("_metadata.file_path").alias("file_path"),
                         F.col("_metadata.file_size").alias("file_size"))
            .groupBy("file_path", "year", "month", "file_size")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select("file_path", F.col("year").cast("int"), F.col("month").cast("int"),
                    F.col("file_size").cast("bigint"), "row_count"))
