"""Embedding vectors as whole numbers, for arithmetic without rounding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickerlake.session import work_folder
from tickerlake.sources import sinks

# Entries stay below this after scaling, so that sums of products fit 64 bits.
LARGEST_ENTRY = 2 ** 26


def whole_vectors(rows: DataFrame, scale: int, dimensions: int, id_column: str,
                  vector_column: str) -> DataFrame:
    """(id, whole): every entry times ``scale``, rounded down; stored once.

    Vectors with NULL, infinite or NaN entries, or not of ``dimensions`` entries,
    are left out. An entry that reaches LARGEST_ENTRY after scaling is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sized = pc.equal(pc.list_value_length(batch["vector"]), dimensions).fill_null(False)
            batch = batch.filter(sized)
            values = pc.list_flatten(batch["vector"]).cast(pa.float64())
            values = values.to_numpy(zero_copy_only=False).reshape(-1, dimensions)  # NULL: NaN
            finite = np.isfinite(values).all(axis=1)
            whole = np.floor(scale * values[finite])
            if (np.abs(whole) >= LARGEST_ENTRY).any():
                raise ValueError(f"an entry of {vector_column} is too large to scale by {scale}")
            ends = np.arange(len(whole) + 1, dtype=np.int32) * dimensions
            yield pa.record_batch(
                [batch["id"].filter(pa.array(finite)),
                 pa.ListArray.from_arrays(ends, whole.astype(np.int32).ravel())],
                names=["id", "whole"])

    named = rows.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").alias("vector"))
    schema = StructType([StructField("id", named.schema["id"].dataType),
                         *StructType.fromDDL("whole array<int>")])
    spark = rows.sparkSession
    return sinks.materialize(spark, named.mapInArrow(run, schema), work_folder(spark, "vectors"))


def matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    """The stored vectors of an Arrow batch, one per row, as 64-bit numbers."""
    return pc.list_flatten(batch["whole"]).to_numpy().reshape(-1, dimensions).astype(np.int64)
