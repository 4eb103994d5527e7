"""Year/month tables whose months are switched to new folders instead of overwritten.

A change writes the new rows of the months it touches once, into a folder of their own.
Then a note names the current folder of every month. Notes are numbered and never
changed: readers take the last complete one, so a change is seen whole or not at all,
and one that was stopped has no effect. A table without notes, or whose last note is
empty, consists of the ``year=/month=`` folders below its root.

Old folders stay for readers that still use them. A ``MonthTable`` removes only those that
it wrote itself and has replaced since.
"""

from __future__ import annotations

import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.functions import calendar_parts, utc_date
from tickerlake.sources import sinks

Months = dict[tuple[int, int], str]
MONTH_FOLDER = re.compile(r"year=(\d+)/month=(\d+)$")


def _files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern``, none if its parent is missing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [str(status.getPath()) for status in found or []]


def _notes_folder(root: str) -> str:
    return f"{root.rstrip('/')}_months"


def last_note(spark: SparkSession, root: str) -> tuple[int, dict[str, Any]]:
    """The number and content of the last complete note; (number, {}) if there is none."""
    notes = sorted(_files(spark, f"{_notes_folder(root)}/*.json"), reverse=True)
    for path in notes:
        content = sinks.read_note(spark, path)
        if content is not None:
            break
    else:
        content = {}
    return (int(notes[0][-17:-5]) if notes else 0), content


def add_note(spark: SparkSession, root: str, number: int, content: dict[str, Any]) -> None:
    sinks.write_note(spark, f"{_notes_folder(root)}/{number:012}.json", content)


def forget_months(spark: SparkSession, root: str) -> None:
    """Read the folders below the root again: call it once they are rewritten in full."""
    number, content = last_note(spark, root)
    if content:
        add_note(spark, root, number + 1, {})


def _month_folders(spark: SparkSession, folder: str) -> Months:
    found = {}
    for path in _files(spark, f"{folder}/year=*/month=*"):
        year, month = MONTH_FOLDER.search(path).groups()
        found[int(year), int(month)] = path
    return found


def read_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current rows of a table; it must have been written in full once."""
    table = MonthTable(spark, root, schema)
    if not table.number and not sinks.is_committed(spark, root):
        raise RuntimeError(f"table at {root} is missing or its last write did not finish")
    return table.read()


class MonthTable:
    """A table partitioned by the year and month of its rows' UTC day.

    ``schema`` ends in no particular order but has ``year`` and ``month``, and either
    ``event_time`` or ``event_date``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.number, note = last_note(spark, root)
        self.months: Months = {(y, m): folder for y, m, folder in note["months"]} if note else (
            _month_folders(spark, self.root))
        self.notes: dict[str, Any] = note.get("notes", {})
        self.written: set[str] = set()

    def read(self, months: set[tuple[int, int]] | None = None) -> DataFrame:
        """The rows of ``months``, or all."""
        return self.read_folders([folder for month, folder in sorted(self.months.items())
                                  if months is None or month in months])

    def read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        stored = StructType([f for f in self.schema if f.name not in ("year", "month")])
        day = "event_date" if "event_date" in stored.names else utc_date(F.col("event_time"))
        parts = calendar_parts(F.col(day) if isinstance(day, str) else day)
        rows = self.spark.read.schema(stored).parquet(*folders)
        return rows.withColumns({c: parts[c] for c in ("year", "month")}).select(*self.schema.names)

    def replace(self, rows: DataFrame, touched: set[tuple[int, int]], **notes: Any) -> None:
        """Let ``rows`` be all there is in the months ``touched``, which hold all of them.

        ``notes`` are kept with the table and change together with it.
        """
        folder = f"{self.root}_versions/{uuid.uuid4().hex}"
        rows.select(*self.schema.names).write.partitionBy("year", "month").parquet(folder)
        written = _month_folders(self.spark, folder)
        replaced = {self.months[m] for m in touched if m in self.months}
        self.months = {m: f for m, f in self.months.items() if m not in touched} | written
        self.notes = self.notes | notes
        self.number += 1
        add_note(self.spark, self.root, self.number, {
            "months": [[*month, path] for month, path in sorted(self.months.items())],
            "notes": self.notes})
        for old in replaced & self.written:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self.written = (self.written - replaced) | set(written.values())
