"""Whitening of embeddings: uncorrelated components of variance one.

Entries become whole numbers, so the scatter matrix is an exact sum that tasks build up
locally. Its eigenvalues are the roots of its exact characteristic polynomial (see
``polynomial``), which Spark computes modulo one prime per task and then isolates root
by root. Neither close nor repeated eigenvalues blur the components. What reaches the
driver is bounded by the square of the number of dimensions.

Defined results: vectors with NULL, infinite or NaN entries, or of another length than
most, are left out; repeated rows count as often as they occur; components without
variance don't exist, so an empty table or equal vectors give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction
from itertools import groupby
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm import polynomial
from tickerlake.llm.tables import read_table
from tickerlake.llm.vectors import matrix, whole_vectors

EXACT = 2 ** 53  # doubles hold all whole numbers up to here


class Scatter(NamedTuple):
    """Exact sums over all vectors: their number, the sum, and count^2 x the covariance."""

    count: int
    total: np.ndarray
    spread: np.ndarray


class Components(NamedTuple):
    """Unit eigenvectors, one per row, and eigenvalues of the spread, greatest first."""

    vectors: np.ndarray
    values: list[Fraction]


def usual_length(rows: DataFrame, vector_column: str) -> int:
    """The most frequent number of entries; ties: the greater; 0 without any."""
    size = F.size(F.col(f"`{vector_column}`"))
    found = rows.where(size > 0).groupBy(size.alias("n")).count()
    first = found.orderBy(F.desc("count"), F.desc("n")).first()
    return first["n"] if first else 0


def scatter(vectors: DataFrame, dimensions: int) -> Scatter:
    """Sum up all vectors and their products, without rounding."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dimensions + 1, dimensions + 1), object)
        for batch in batches:
            # The leading 1 makes the products hold the count and the sums as well.
            block = np.insert(matrix(batch, dimensions).astype(float), 0, 1, axis=1)
            rows = int(EXACT // max(1, (block ** 2).max(initial=0)))
            for start in range(0, len(block), rows):
                part = block[start:start + rows]
                sums += (part.T @ part).astype(np.int64).astype(object)
        row, column = np.triu_indices(dimensions + 1)
        totals = pa.array(map(Decimal, sums[row, column].tolist()), pa.decimal128(38, 0))
        yield pa.record_batch([row, column, totals], names=["row", "column", "total"])

    parts = vectors.mapInArrow(run, "row long, column long, total decimal(38,0)")
    sums = np.zeros((dimensions + 1, dimensions + 1), object)
    for row, column, total in parts.groupBy("row", "column").agg(F.sum("total")).collect():
        sums[row, column] = sums[column, row] = int(total)
    count, total = sums[0, 0], sums[0, 1:]
    return Scatter(count, total, count * sums[1:, 1:] - np.outer(total, total))


def characteristic_polynomial(spark: SparkSession, spread: np.ndarray) -> list[int]:
    """The coefficients of det(x - spread), constant first; Spark shares out the primes."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(found=[polynomial.polynomial_modulo(spread, p)
                                      for p in frame["prime"].tolist()])

    primes = spark.createDataFrame([(p,) for p in polynomial.primes(spread)], "prime long")
    found = primes.mapInPandas(run, "prime long, found array<long>").collect()
    return polynomial.combined({row["prime"]: row["found"] for row in found})


def principal_components(spark: SparkSession, spread: np.ndarray, wanted: int) -> Components:
    """At most ``wanted`` components, those with the greatest variance; tasks share the roots."""
    coefficients = characteristic_polynomial(spark, spread)
    rank = len(spread) - next(i for i, c in enumerate(coefficients) if c)

    def find_roots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [polynomial.root(coefficients, n) for n in frame["number"].tolist()]
            yield frame.assign(value=list(map(str, found)))

    def find_vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([
                (value, i, vector) for value, repeats in frame.itertuples(index=False)
                for i, vector in enumerate(
                    polynomial.null_vectors(spread, Fraction(value), repeats).tolist())],
                columns=["value", "place", "vector"])

    # One task per root: each takes many steps with long numbers.
    count = min(rank, wanted)
    if not count:
        return Components(np.zeros((0, len(spread))), [])
    roots = spark.range(1, count + 1, numPartitions=count).toDF("number").mapInPandas(
        find_roots, "number long, value string").collect()
    values = [Fraction(row["value"]) for row in sorted(roots)]
    distinct = [(str(value), len(list(same))) for value, same in groupby(values)]
    frame = spark.createDataFrame(distinct, "value string, repeats int").repartition(len(distinct))
    found = {(row["value"], row["place"]): row["vector"] for row in frame.mapInPandas(
        find_vectors, "value string, place int, vector array<double>").collect()}
    return Components(np.array([found[value, i] for value, repeats in distinct
                                for i in range(repeats)]), values)


def _square_root(value: Fraction) -> float:
    """To double precision, also where the value is no double."""
    bits = max(0, 128 - value.numerator.bit_length() + value.denominator.bit_length())
    return isqrt((value.numerator << 2 * bits) // value.denominator) / (1 << bits)


class Whitener:
    """Projects vectors on the components, each divided by its standard deviation."""

    def __init__(self, sums: Scatter, components: Components):
        self.count = sums.count
        self.total = sums.total.astype(np.int64)
        # Deviations are multiplied by the count, and so are these roots.
        self.weights = components.vectors.T / np.array(list(map(_square_root, components.values)))

    def deviations(self, vectors: np.ndarray) -> np.ndarray:
        """count x vector - total, exactly."""
        return self.count * vectors - self.total

    def __call__(self, deviations: np.ndarray) -> np.ndarray:
        return deviations.astype(float) @ self.weights


def identity_error(vectors: DataFrame, whitener: Whitener) -> float:
    """The greatest difference between the covariance of the whitened vectors and the identity."""
    dimensions, size = whitener.weights.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            white = whitener(whitener.deviations(matrix(batch, dimensions)))
            products += white.T @ white
        row, column = np.indices(products.shape).reshape(2, -1)
        yield pa.record_batch([row, column, products.ravel()], names=["row", "column", "part"])

    parts = vectors.mapInArrow(run, "row long, column long, part double")
    covariance = parts.groupBy("row", "column").agg((F.sum("part") / whitener.count).alias("value"))
    identity = (F.col("row") == F.col("column")).cast("double")
    return covariance.agg(F.max(F.abs(F.col("value") - identity))).first()[0]


def whiten(spark: SparkSession, rows: DataFrame, components: int = 32, scale: int = 64,
           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector and component: id, component, n, deviation, whitened, explained, identity_error.

    Entries are multiplied by ``scale`` and rounded down. ``deviation`` is the squared
    length of n x the vector less the sum of all; ``explained`` is the component's share
    of the variance; ``identity_error`` tells how far the covariance of all whitened
    vectors is from the identity. ``rows`` may have any further columns.
    """
    dimensions = usual_length(rows, vector_column) or 1
    vectors = whole_vectors(rows, scale, dimensions, id_column, vector_column)
    sums = scatter(vectors, dimensions)
    found = principal_components(spark, sums.spread, components)
    size, trace = len(found.values), sum(sums.spread.diagonal().tolist())
    schema = StructType([vectors.schema["id"], *StructType.fromDDL(
        "component int, n long, deviation decimal(38,0), whitened double, explained double, "
        "identity_error double")])
    if not size:
        return spark.createDataFrame([], schema)
    whitener = Whitener(sums, found)
    explained = np.array([float(value / trace) for value in found.values])
    error = identity_error(vectors, whitener)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                deviations = whitener.deviations(matrix(batch, dimensions))
                reach = int(np.abs(deviations).max(initial=0))
                fits = dimensions * reach ** 2 < 2 ** 63
                squares = (deviations if fits else deviations.astype(object)) ** 2
                lengths = pa.array(map(Decimal, squares.sum(axis=1).tolist()), pa.decimal128(38, 0))
                each = pa.array(np.repeat(np.arange(len(deviations)), size))
                count = len(each)
                yield pa.record_batch(
                    [batch["id"].take(each),
                     np.tile(np.arange(1, size + 1, dtype=np.int32), len(deviations)),
                     np.full(count, sums.count), lengths.take(each), whitener(deviations).ravel(),
                     np.tile(explained, len(deviations)), np.full(count, error)],
                    names=schema.names)

    return vectors.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the first 32 components.

    ``deviation`` is NULL where it exceeds 64 bits; ``exact_deviation`` always has it.
    """
    rows = whiten(spark, read_table(spark, folder, "embeddings"))
    return rows.select(F.col("id").alias("vec_id"), "component", "n",
                       F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                       "explained", "identity_error", F.col("deviation").alias("exact_deviation"))
