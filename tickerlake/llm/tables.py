"""Reading corpus tables, and Arrow helpers shared by the operators."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts handed to Python code at once, in bytes; one longer text is a slice alone.
SLICE_BYTES = 4_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to; NULL for a NULL id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions starts[i], starts[i] + 1, ... of all runs, one run after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds at most SLICE_BYTES of ``column``.

    Bounds the memory of Python code that works on a slice at a time, however
    long the texts are. No row is left out.
    """
    gc.disable()  # many small objects and no cycles: collections would only cost time
    try:
        for batch in batches:
            sizes = pc.binary_length(batch[column]).fill_null(0).to_pylist()
            start = total = 0
            for i, size in enumerate(sizes):
                if total and total + size > SLICE_BYTES:
                    yield batch.slice(start, i - start)
                    start, total = i, 0
                total += size
            if start < len(sizes):
                yield batch.slice(start)
    finally:
        gc.enable()
