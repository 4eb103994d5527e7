"""Writers: JSON landings, Parquet layers, partition replacement and table loads.

Every writer goes through Spark's file commit protocol: files become visible
only when the job commits, and a ``_SUCCESS`` marker is written last.
``read_committed`` refuses to read a layer folder without that marker, so a
job that was stopped half-way is detected rather than read as if complete.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.sources.files import scan_partitioned


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, root: str) -> bool:
    """True when the table folder holds the marker of a finished write."""
    return _path_exists(spark, f"{root.rstrip('/')}/_SUCCESS")


def read_committed(spark: SparkSession, root: str, schema: StructType | None = None,
                   require_marker: bool = True) -> DataFrame:
    """Read a table folder only if its last write finished.

    Snapshot tables written with dynamic partition overwrite carry no job
    marker (each date folder is swapped in whole at commit), so for them
    ``require_marker=False`` only requires the folder to exist.
    """
    ready = is_committed(spark, root) if require_marker else _path_exists(spark, root)
    if not ready:
        raise RuntimeError(f"table at {root} is missing or its last write did not finish")
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


def land_json(df: DataFrame, root: str, date_col: str) -> None:
    """Write rows as JSON Lines under ``<root>/date=<value>``, one folder per date.

    Only the dates present in ``df`` are replaced; other dates stay. Adaptive
    execution splits a large date over several tasks.
    """
    (df.withColumn("date", F.col(date_col))
     .hint("rebalance", "date")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("date")
     .json(root))


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned Parquet table."""
    df.write.mode("overwrite").parquet(path)


def write_snapshots(df: DataFrame, root: str, date_col: str = "date") -> None:
    """Replace the daily snapshot folders ``<root>/date=<d>`` of the dates in ``df``.

    Rewriting a run date leaves every other date untouched (dynamic overwrite).
    Adaptive execution splits a large date over several tasks.
    """
    (df.hint("rebalance", date_col)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col)
     .parquet(root))


def write_partitioned(df: DataFrame, root: str, cluster_by: Sequence[str] | None = None) -> None:
    """Replace a whole table, laid out in ``year=/month=`` folders.

    With ``cluster_by`` the rows of a month are brought together first, so a
    task writes few files, sorted by those keys for min/max pruning. Adaptive
    execution splits a large month over several tasks, whatever its keys are.
    """
    if cluster_by:
        df = df.hint("rebalance", "year", "month").sortWithinPartitions(
            "year", "month", *cluster_by)
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy("year", "month")
     .parquet(root))


def write_compacted(df: DataFrame, root: str, max_files: int = 4,
                    spread_col: str = "ticker") -> None:
    """``write_partitioned`` with at most ``max_files`` files per month folder.

    Rows are spread over ``max_files`` hash buckets of ``spread_col`` inside each
    month, and each (year, month, bucket) goes to exactly one task, so a folder
    gets at most ``max_files`` files while the write still runs in parallel.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(max_files))
    write_partitioned(df.repartition("year", "month", bucket), root)


def _cast_to(df: DataFrame, target: StructType) -> DataFrame:
    """Match columns by name ignoring case; absent columns become NULL.

    Values are cast with ANSI rules, so a value that does not fit the target
    type raises instead of turning into NULL.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in target.fields:
        source = by_lower.get(field.name.lower())
        value = F.col(f"`{source}`") if source else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _folder_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("pathGlobFilter", "*.parquet").option("basePath", root).parquet(root)


def stage_load(spark: SparkSession, source_root: str, target: StructType,
               staging_path: str) -> DataFrame:
    """Read the ``*.parquet`` files of a table folder, cast them to the target
    schema by name and write them to a staging folder; returns the staged rows.

    Partition columns (``year``, ``month``) come from the folder names. Any
    cast error fails here, before the target is touched.
    """
    staged = _cast_to(_folder_rows(spark, source_root), target)
    staged.write.mode("overwrite").parquet(staging_path)
    return spark.read.schema(target).parquet(staging_path)


def load_by_name(spark: SparkSession, source_root: str, table: str, staging_path: str) -> None:
    """Append a table folder's Parquet files into an existing catalog table."""
    target = spark.table(table).schema
    staged = stage_load(spark, source_root, target, staging_path)
    staged.write.insertInto(table, overwrite=False)


def switch_table(spark: SparkSession, table: str, folder: str) -> None:
    """Let a catalog table read ``folder`` from now on: one change in the catalog.

    The folder it read before stays as it is, so queries that still read it finish.
    """
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def reload_rows(spark: SparkSession, rows: DataFrame, table: str, version_path: str) -> None:
    """Replace a catalog table's rows with ``rows``, matched by name and cast strictly.

    The cast rows are written to ``version_path``, a new folder, and only when all are
    there does the table switch to it. A load that fails at any point, or is stopped,
    leaves the previous rows in place.
    """
    _cast_to(rows, spark.table(table).schema).write.mode("overwrite").parquet(version_path)
    switch_table(spark, table, version_path)


def reload_table(spark: SparkSession, source_root: str, table: str, version_path: str) -> None:
    """``reload_rows`` with the ``*.parquet`` files of a table folder."""
    reload_rows(spark, _folder_rows(spark, source_root), table, version_path)


def read_partitioned(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Read a committed year/month table back in its declared column order."""
    if not is_committed(spark, root):
        raise RuntimeError(f"table at {root} is missing or its last write did not finish")
    return scan_partitioned(spark, root).select(*columns)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return it read back.

    Cuts the lineage of an intermediate result that a plan reads more than
    once, so it is computed once; the stored copy survives lost executors.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_note(spark: SparkSession, path: str, content: object) -> None:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    stream.write(bytearray(json.dumps(content).encode()))
    stream.close()


def read_note(spark: SparkSession, path: str) -> object:
    """The content of a note; None if there is none or its writing was stopped."""
    if not _path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(path)
    stream = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(source)
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    try:
        return json.loads(text)
    except ValueError:
        return None


def _swap_in(spark: SparkSession, root: str, staged_path: str, cols: Sequence[str],
             touched: set[tuple]) -> None:
    """Put staged rows in the place of their partitions; doing it again changes nothing."""
    staged = spark.read.parquet(staged_path)
    if not is_committed(spark, root):
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*cols).parquet(root))
        return
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(root))
    if not touched:
        return
    present = {tuple(r) for r in staged.select(*cols).distinct().collect()}
    for values in touched - present:
        folder = "/".join([root.rstrip("/"), *(f"{c}={v}" for c, v in zip(cols, values))])
        if _path_exists(spark, folder):
            # A partitioned write of no rows leaves a folder without data files,
            # which readers do not take for a partition.
            (staged.where(F.lit(False)).write.mode("overwrite")
             .option("partitionOverwriteMode", "static").partitionBy(*cols).parquet(folder))


def finish_swap(spark: SparkSession, root: str) -> None:
    """Complete the last ``replace_partition_set`` of a table if it was stopped.

    Call it before reading a table whose partitions are about to be replaced.
    """
    note = f"{root.rstrip('/')}_swap"
    pending = read_note(spark, note)
    if pending:
        _swap_in(spark, root, pending["staged"], pending["columns"],
                 set(map(tuple, pending["touched"])))
        write_note(spark, note, None)


def replace_partition_set(spark: SparkSession, root: str, rows: DataFrame,
                          partition_cols: Sequence[str], touched: set[tuple],
                          staging: str) -> None:
    """Replace the partitions of ``rows``, and empty those of ``touched`` without rows.

    Spark deletes a partition before it moves the new files in, so a stop between
    the two would lose rows. Therefore ``rows`` are staged whole first, and a note
    beside the table (``<root>_swap``) names them until they are in place. After a
    stop, ``finish_swap`` repeats the step from the staged copy.
    """
    finish_swap(spark, root)
    staged_path = f"{staging}/rows"
    materialize(spark, rows, staged_path)
    write_note(spark, f"{root.rstrip('/')}_swap", {
        "staged": staged_path, "columns": list(partition_cols), "touched": sorted(touched)})
    finish_swap(spark, root)


def replace_months(spark: SparkSession, root: str, rows: DataFrame,
                   touched: set[tuple[int, int]], staging: str) -> None:
    """``replace_partition_set`` for a year/month table."""
    replace_partition_set(spark, root, rows, ["year", "month"], touched, staging)


def remember_months(spark: SparkSession, path: str, months: set[tuple[int, int]],
                    ) -> set[tuple[int, int]]:
    """Add ``months`` to those noted at ``path``, which outlive a stop; returns all."""
    known = months | set(map(tuple, read_note(spark, path) or []))
    write_note(spark, path, sorted(known))
    return known
