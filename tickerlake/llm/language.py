"""Languages of a document, as a mixture of n-gram models.

Training counts hashed byte trigrams of letters and spaces for every language
of the labelled rows. A document is then explained as a mixture: expectation-
maximisation estimates what share of its trigrams each language contributed.
The set of languages starts with the best single one and takes another only
when the likelihood gained exceeds a penalty that grows with the logarithm of
the text's length, so a quotation must carry its weight to count.

Texts without a learned trigram, such as codes ("Q4 2019"), are read again with
everything but letters as white space, so that single letters count as words. If
that gives no learned trigram either, the text gets the language learned from most.

The model holds GRAM_SLOTS numbers per language and is sent to every task.

Defined results: a text that is NULL or has no letter gets language ``und``,
score 0 and no shares, and so does every text when no labelled row has one;
rows with a NULL language or text teach nothing; repeated rows count as often
as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm.tables import fold, read_table, slices

UNDETERMINED = "und"
GRAM_SLOTS = 1 << 15
SMOOTHING = 0.5
GRAM_BYTES = 3
MOST_TURNS = 50  # of expectation-maximisation; it usually settles within ten
SETTLED = 1e-3

_KEPT = np.zeros(256, np.uint32)  # letters and non-ASCII bytes as they are, white space as one
_KEPT[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_KEPT[128:] = np.arange(128, 256)
_KEPT[[9, 10, 11, 12, 13, 32]] = 32


def gram_counts(text: str, only_letters: bool = False) -> np.ndarray:
    """How often each hashed trigram of letters and spaces occurs in a text.

    Other characters end a trigram, or are taken as white space if ``only_letters``.
    """
    codes = _KEPT[np.frombuffer(f" {text.lower()} ".encode(), np.uint8)]
    if only_letters:
        codes = np.where(codes > 0, codes, 32)
        codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]
    first, second, third = codes[:-2], codes[1:-1], codes[2:]
    whole = (first > 0) & (second > 0) & (third > 0)
    grams = (first << 16 | second << 8 | third)[whole]
    slots = (grams * np.uint32(2654435761)) >> np.uint32(32 - GRAM_SLOTS.bit_length() + 1)
    return np.bincount(slots, minlength=GRAM_SLOTS)


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (lang, text) and their trigram probabilities."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                own = counts.setdefault(lang, np.zeros(GRAM_SLOTS, np.int64))
                own += gram_counts(text.as_py())
        for lang, own in counts.items():
            slots = np.flatnonzero(own)
            yield pa.record_batch([pa.array([lang] * len(slots), pa.string()),
                                   pa.array(slots.astype(np.int32)), pa.array(own[slots])],
                                  names=["lang", "slot", "n"])

    rows = (labelled.select("lang", "text").dropna().mapInArrow(run, "lang string, slot int, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["lang"].unique())
    counts = np.full((len(names), GRAM_SLOTS), SMOOTHING)
    counts[np.searchsorted(names, rows["lang"]), rows["slot"]] += rows["n"]
    return names, counts / counts.sum(axis=1, keepdims=True)


def _mixture(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the rows of ``chances`` that explain ``counts`` best; the log-likelihood."""
    shares = np.full(len(chances), 1 / len(chances))
    total = counts.sum()
    for _ in range(MOST_TURNS if len(chances) > 1 else 0):
        fresh = shares * (chances @ (counts / (shares @ chances))) / total
        moved = np.abs(fresh - shares).max()
        shares = fresh
        if moved < SETTLED:
            break
    return shares, float(counts @ np.log(shares @ chances))


def identify(text: str | None, chances: np.ndarray, unseen: np.ndarray) -> list[tuple[int, float]]:
    """(language number, share) of a text, largest share first; empty if undetermined.

    ``unseen`` has each language's chance of a trigram it was not learned with, as a
    column; it is the lower, the more was learned.
    """
    if not text or not len(chances) or not any(map(str.isalpha, text)):
        return []
    for only_letters in (False, True):
        counts = gram_counts(text, only_letters)
        seen = np.flatnonzero(counts)
        if (chances[:, seen] > unseen).any():
            break
    else:
        return [(int(unseen.argmin()), 1.0)]
    counts, chances = counts[seen].astype(float), chances[:, seen]
    alone = np.log(chances) @ counts
    chosen, shares, best = [int(alone.argmax())], np.ones(1), float(alone.max())
    # Each letter is part of GRAM_BYTES trigrams, which count as one observation.
    penalty = GRAM_BYTES * 0.5 * np.log(1 + counts.sum() / GRAM_BYTES)
    for other in np.argsort(-_mixture(chances, counts)[0], kind="stable").tolist():
        if other in chosen:
            continue
        more, likelihood = _mixture(chances[[*chosen, other]], counts)
        if likelihood - best <= penalty:
            break
        chosen, shares, best = [*chosen, other], more, likelihood
    return sorted(zip(chosen, shares.tolist()), key=lambda x: (-x[1], x[0]))


def detect(spark: SparkSession, docs: DataFrame, model: tuple[list[str], np.ndarray],
           text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (its share, 0 to 1) and ``languages``.

    ``languages`` lists every language found with its share. Columns of ``docs``
    that have these names are replaced.
    """
    names, chances = model
    added = StructType.fromDDL(
        "lang_pred string, score double, languages array<struct<lang: string, share: double>>")
    kept = docs.drop("lang_pred", "score", "languages")
    sent = spark.sparkContext.broadcast((chances, chances.min(axis=1, keepdims=True)))
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            found = [identify(t.as_py(), *sent.value) for t in batch[text_column]]
            columns = [pa.array([names[x[0][0]] if x else UNDETERMINED for x in found], pa.string()),
                       pa.array([min(1.0, x[0][1]) if x else 0.0 for x in found], pa.float64()),
                       pa.array([[{"lang": names[k], "share": s} for k, s in x] for x in found],
                                kind)]
            yield pa.record_batch([*batch.columns, *columns], names=[
                *batch.schema.names, "lang_pred", "score", "languages"])

    return kept.mapInArrow(run, StructType([*kept.schema, *added]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    model = learn(docs.where(~held_out))
    return detect(spark, docs.select("doc_id", held_out.alias("held_out"), "text"),
                  model).drop("text")
