"""Writers and loads: snapshots, compaction, name-matched loads, safe reloads, CSV."""

from __future__ import annotations

import glob
import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from tickerlake.operators.conform import clean_headlines
from tickerlake.session import work_folder
from tickerlake.sources import sinks
from tickerlake.sources import (
    file_manifest, load_by_name, reload_table, scan_headlines_csv, scan_partitioned,
    write_compacted, write_snapshots,
)


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_snapshot_rewrite_replaces_only_that_day(spark):
    root = work_folder(spark, "snapshots")

    def day(d, v):
        return spark.createDataFrame([(d, v)], "date string, v long")

    write_snapshots(day("2026-01-01", 1), root)
    write_snapshots(day("2026-01-02", 2), root)
    write_snapshots(day("2026-01-01", 3), root)
    rows = sorted(tuple(r) for r in spark.read.schema("v long, date string").parquet(root)
                  .select("date", "v").collect())
    assert rows == [("2026-01-01", 3), ("2026-01-02", 2)]


def test_compacted_write_has_at_most_four_files_per_month(spark):
    root = work_folder(spark, "compacted")
    df = spark.range(5000).select(
        (F.col("id") % 37).cast("string").alias("ticker"),
        F.lit(2026).alias("year"), (F.col("id") % 2 + 1).alias("month"),
        F.col("id").alias("v")).repartition(16)
    write_compacted(df, root, max_files=4)
    manifest = file_manifest(spark, root).collect()
    per_month = {}
    for r in manifest:
        per_month[(r.year, r.month)] = per_month.get((r.year, r.month), 0) + 1
    assert per_month and max(per_month.values()) <= 4
    assert sum(r.row_count for r in manifest) == 5000
    assert all(r.file_size > 0 for r in manifest)


def _gold_folder(spark, rows, schema):
    root = work_folder(spark, "gold")
    spark.createDataFrame(rows, schema).write.partitionBy("year", "month").parquet(root)
    return root


def test_load_by_name_matches_columns_ignoring_case_and_order(spark):
    root = _gold_folder(spark, [("A", 1.5, "x", 2026, 3)],
                        "ticker string, price double, extra string, year int, month int")
    name = f"load_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (NOTE string, MONTH int, PRICE double, TICKER string) "
              f"USING parquet LOCATION '{work_folder(spark, 'serving')}'")
    load_by_name(spark, root, name, work_folder(spark, "staging"))
    assert [tuple(r) for r in spark.table(name).collect()] == [(None, 3, 1.5, "A")]


def test_reload_is_not_additive_and_bad_values_keep_previous_rows(spark):
    good = _gold_folder(spark, [("A", "1", 2026, 3)], "ticker string, n string, year int, month int")
    bad = _gold_folder(spark, [("A", "not a number", 2026, 3)],
                       "ticker string, n string, year int, month int")
    name = f"reload_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (ticker string, n bigint, year int, month int) "
              f"USING parquet LOCATION '{work_folder(spark, 'serving')}'")
    reload_table(spark, good, name, work_folder(spark, "staging"))
    reload_table(spark, good, name, work_folder(spark, "staging"))
    assert spark.table(name).count() == 1
    with pytest.raises(Exception):
        reload_table(spark, bad, name, work_folder(spark, "staging"))
    assert [tuple(r) for r in spark.table(name).collect()] == [("A", 1, 2026, 3)]


def test_a_load_that_fails_half_way_keeps_the_previous_rows(spark, monkeypatch):
    source = _gold_folder(spark, [(str(n), n, 2026, 3) for n in range(40)],
                          "ticker string, n int, year int, month int")
    name = f"reload_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (ticker string, n bigint, year int, month int) "
              f"USING parquet LOCATION '{work_folder(spark, 'serving')}'")
    reload_table(spark, source, name, work_folder(spark, "version"))
    before = spark.table(name)
    # One file of a larger load can't be read: other tasks have written theirs by then.
    larger = work_folder(spark, "gold")
    spark.range(200).selectExpr("string(id) ticker", "int(id) n", "2026 year", "3 month").repartition(
        8).write.partitionBy("year", "month").parquet(larger)
    broken = sorted(glob.glob(f"{_local(larger)}/year=2026/month=3/*.parquet"))[-1]
    content = open(broken, "rb").read()
    with open(broken, "wb") as file:
        file.write(content[:4] + bytes(len(content) - 300) + content[-296:])
    with pytest.raises(Exception):
        reload_table(spark, larger, name, work_folder(spark, "version"))
    assert sorted(spark.table(name).select("n").toPandas()["n"]) == list(range(40))
    # Stopped after the rows are written, before the table switches to them.
    monkeypatch.setattr(sinks, "switch_table", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
    with pytest.raises(KeyboardInterrupt):
        reload_table(spark, source, name, work_folder(spark, "version"))
    monkeypatch.undo()
    assert spark.table(name).count() == before.count() == 40


def test_headline_csv_export_is_parsed_and_cleaned(spark, tmp_path):
    # A made-up export: unnamed index column, padded header, quoted commas,
    # doubled quotes and an embedded newline.
    text = (',Title ,date, STOCK\n'
            '0,"Rating, AAA",2020-06-05 22:30:54-04:00,AAA\n'
            '1,"Say ""hi""\nagain",2020-06-05,NA\n'
            '2,Bare year,2020,BBB\n'
            '3,No stock,2020-06-05,\n')
    path = os.path.join(tmp_path, "archive.csv")
    with open(path, "w") as handle:
        handle.write(text)
    rows = clean_headlines(scan_headlines_csv(spark, path)).collect()
    assert [tuple(r) for r in rows] == [("Rating, AAA", "2020-06-06", "AAA"),
                                        ('Say "hi"\nagain', "2020-06-05", "NA")]


def test_partitioned_read_recovers_year_and_month(spark):
    root = _gold_folder(spark, [("A", 2026, 3)], "ticker string, year int, month int")
    row = scan_partitioned(spark, root).first()
    assert (row.year, row.month) == (2026, 3)


@pytest.mark.parametrize("stop", ["before", "during", "after"])
def test_a_stopped_swap_is_finished_from_its_staged_rows(spark, monkeypatch, stop):
    root, schema = work_folder(spark, "swap"), "v long, year int, month int"
    rows = spark.createDataFrame([(1, 2026, 1), (2, 2026, 2), (3, 2026, 3)], schema)
    sinks.replace_months(spark, root, rows, set(), work_folder(spark, "s"))
    swap_in = sinks._swap_in

    def stopped(spark, root, *args):
        if stop == "during":  # Spark deletes a month before it moves the new files in
            shutil.rmtree(_local(f"{root}/year=2026/month=3"))
        if stop == "after":
            swap_in(spark, root, *args)
        raise KeyboardInterrupt

    monkeypatch.setattr(sinks, "_swap_in", stopped)
    with pytest.raises(KeyboardInterrupt):
        sinks.replace_months(spark, root, spark.createDataFrame([(30, 2026, 3)], schema),
                             {(2026, 2), (2026, 3)}, work_folder(spark, "s"))
    monkeypatch.setattr(sinks, "_swap_in", swap_in)
    for _ in range(2):
        sinks.finish_swap(spark, root)
        back = scan_partitioned(spark, root).select("v", "year", "month")
        assert sorted(tuple(r) for r in back.collect()) == [(1, 2026, 1), (30, 2026, 3)]
    assert sinks.is_committed(spark, root)


def test_one_large_run_date_is_written_by_several_tasks(spark):
    root, key = work_folder(spark, "large"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "100k")
    try:
        write_snapshots(spark.range(0, 200_000, 1, 8).select(
            F.sha2(F.col("id").cast("string"), 256).alias("v"), F.lit("2026-01-01").alias("date")), root)
    finally:
        spark.conf.unset(key)
    rows = spark.read.parquet(root)
    assert rows.count() == 200_000
    assert rows.select(F.input_file_name()).distinct().count() > 1


def test_replacing_months_empties_a_month_left_without_rows(spark):
    from tickerlake.sources.sinks import replace_months
    root = work_folder(spark, "months")
    rows = spark.createDataFrame([(1, 2026, 1), (2, 2026, 2), (3, 2026, 3)],
                                 "v long, year int, month int")
    replace_months(spark, root, rows, {(2026, 1), (2026, 2), (2026, 3)}, work_folder(spark, "s"))
    moved = spark.createDataFrame([(20, 2026, 3)], "v long, year int, month int")
    replace_months(spark, root, moved, {(2026, 2), (2026, 3)}, work_folder(spark, "s"))
    back = scan_partitioned(spark, root).select("v", "year", "month")
    assert sorted(tuple(r) for r in back.collect()) == [(1, 2026, 1), (20, 2026, 3)]
    replace_months(spark, root, moved, {(2026, 3), (2026, 4)}, work_folder(spark, "s"))
    assert scan_partitioned(spark, root).count() == 2
