"""Grading documents by ordinal regression on rated examples.

A cumulative-link model shares one set of weights between all grades: the chance
of a grade above k is the logistic function of the text's score minus threshold
k, and the thresholds are ordered. It gives an expected grade for ranking and the
chance of reaching a grade for selection.

The score adds up weights of hashed features: every distinct word, and how dense
each sign, digit and capital is in the text.

The model learns from at most SAMPLE_ROWS rated documents, picked by the hash of
their id; all documents are scored whole.

Defined results: NULL and empty texts have no features and get the score 0; an
unrated corpus can't be graded and raises ValueError; repeated rows are returned
as they are.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm.tables import read_table, slices

SAMPLE_ROWS = 10_000
SLOTS = 1 << 18
LEAST_ERRORS = 5  # standard errors by which a feature must move the mean grade to get a weight
STEPS = 300
PENALTY = 1e-5
_SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_SIGNS = np.array([b for b in range(33, 127) if not chr(b).islower()])


def features(text: str | None) -> np.ndarray:
    """The slots of a text's features, each once."""
    data = (text or "").encode()
    if not data:
        return np.empty(0, np.int64)
    words = set(data.lower().translate(_SPACES).split())
    slots = np.fromiter(map(crc32, words), np.int64, len(words))
    density = np.bincount(np.frombuffer(data, np.uint8), minlength=256)[_SIGNS] / len(data)
    dense = density > 1 / 1024
    levels = np.log2(density[dense] * 1024).astype(np.int64)
    return np.unique(np.concatenate([slots, _SIGNS[dense] * 0x9E3779B1 + levels * 0x85EBCA6B])
                     % SLOTS)


@dataclass(frozen=True)
class Grades:
    weights: np.ndarray
    thresholds: np.ndarray  # rising; between grade k and k + 1

    def above(self, text: str | None) -> np.ndarray:
        """The chance of a grade above each threshold."""
        score = self.weights[features(text)].sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


def fit(slots: list[np.ndarray], grades: np.ndarray) -> Grades:
    """Fit the model to the features and grades (0, 1, ...) of rated documents."""
    sizes = np.array([len(s) for s in slots])
    flat, row = np.concatenate(slots), np.repeat(np.arange(len(slots)), sizes)
    # Thousands of rare words tell nothing and would drown the few that do.
    apart = np.bincount(flat, (grades - grades.mean())[row], minlength=SLOTS)
    error = grades.std() * np.sqrt(np.bincount(flat, minlength=SLOTS))
    telling = np.abs(apart) > LEAST_ERRORS * error
    flat, row = flat[telling[flat]], row[telling[flat]]
    levels = int(grades.max())
    weights, cuts = np.zeros(SLOTS), np.linspace(-1, 1, levels) if levels > 1 else np.zeros(levels)
    state = np.concatenate([weights, cuts])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    over = grades[:, None] > np.arange(levels)
    for step in range(1, STEPS + 1):
        score = np.bincount(row, state[flat], minlength=len(slots))
        # Each threshold is a yes-or-no question with the same score.
        miss = 1 / (1 + np.exp(np.clip(state[SLOTS:] - score[:, None], -50, 50))) - over
        slope = np.concatenate([
            np.bincount(flat, miss.sum(axis=1)[row], minlength=SLOTS), -miss.sum(axis=0)])
        slope = slope / len(slots) + PENALTY * np.append(state[:SLOTS], np.zeros(levels))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state = state - 0.05 * (mean / (1 - 0.9**step)) / (
            np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        state[SLOTS:] = np.sort(state[SLOTS:])
    return Grades(state[:SLOTS], state[SLOTS:])


def learn(docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Grades:
    """Fit the model to ``docs`` (doc_id, text) that ``ratings`` (doc_id, grade) rates."""
    sample = ratings.dropna().dropDuplicates(["doc_id"]).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            slots = [features(t.as_py()) for t in batch["text"]]
            yield pa.record_batch([batch["grade"], pa.array(slots, pa.list_(pa.int32()))],
                                  names=["grade", "slots"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select(F.col("grade").cast("int"), "text").mapInArrow(run, "grade int, slots array<int>")
            .toPandas())
    if rows.empty or rows["grade"].max() < 1:
        raise ValueError("no rated documents, or all have the lowest grade")
    return fit(rows["slots"].tolist(), rows["grade"].to_numpy())


def grade(spark: SparkSession, docs: DataFrame, model: Grades,
          text_column: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade`` and ``reaches``, the chance of grade 1, 2, ... or more.

    Columns of ``docs`` that have these names are replaced.
    """
    kept = docs.drop("expected_grade", "reaches")
    sent = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            reaches = [sent.value.above(t.as_py()) for t in batch[text_column]]
            yield pa.record_batch(
                [*batch.columns, pa.array([float(r.sum()) for r in reaches], pa.float64()),
                 pa.array(reaches, pa.list_(pa.float64()))],
                names=[*batch.schema.names, "expected_grade", "reaches"])

    added = StructType.fromDDL("expected_grade double, reaches array<double>")
    return kept.mapInArrow(run, StructType([*kept.schema, *added]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected grade, and whether it is good enough to keep.

    Grades: 0 toxic, 1 poor, 2 good. Kept is what is more likely good than not.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ratings = read_table(spark, folder, "labels").select("doc_id", F.when(
        F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2).alias("grade"))
    graded = grade(spark, docs, learn(docs, ratings))
    good = F.element_at("reaches", -1)
    return graded.select("doc_id", "expected_grade", good.alias("good_probability"),
                         (good >= 0.5).alias("kept"))
