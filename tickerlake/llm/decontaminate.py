"""Benchmark items that occur in training texts, also edited or paraphrased.

1. Every run of SEED_WORDS words of an item is a seed, however common it is. A text
   that contains a seed may contain its item around that place.
2. Such a place is dropped only when the words it shares with the item, repeated
   ones counted as often as both have them, are too few for the least score: an
   alignment can't match more.
3. Smith-Waterman alignment compares the item with the words around each place
   left: a match counts 1, a changed, added or missing word -1. The best sum,
   divided by the item's words, is the score.

Words are lower-cased and cut at ASCII punctuation. The benchmark is held against
all texts in blocks of at most BLOCK_ITEMS items, which bounds what is broadcast;
a larger benchmark takes more passes.

Defined results: NULL and empty texts and items match nothing; items shorter than
a seed are one seed as a whole; repeated items are reported each; rows of the
documents are never dropped here.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm.tables import read_table, slices

SEED_WORDS = 3
BLOCK_ITEMS = 20_000
LEAST_SCORE = 0.5
PAIRS_AT_ONCE = 512
PLACES_AT_ONCE = 20_000
_SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_SPACES).split()


@dataclass
class Items:
    """One block of benchmark items, with their words as numbers."""
    ids: list
    words: list[np.ndarray]
    numbers: dict[bytes, int]
    lengths: np.ndarray
    repeats: list[np.ndarray]  # how often each word stood in its item before
    seeds: np.ndarray  # sorted; one entry per place of a seed
    places: np.ndarray  # (item, offset) of each entry

    @classmethod
    def read(cls, rows: list) -> Items:
        numbers: dict[bytes, int] = {}
        ids, words, repeats = [], [], []
        for item_id, text in rows:
            own = [numbers.setdefault(w, len(numbers)) for w in words_of(text)]
            if own:
                ids.append(item_id)
                words.append(np.array(own, np.int64))
                counts, before = Counter(), []
                for word in own:
                    before.append(counts[word])
                    counts[word] += 1
                repeats.append(np.array(before, np.int64))
        found = cls(ids, words, numbers, np.array([len(own) for own in words], np.int64), repeats,
                    np.empty(0, np.int64), np.empty((0, 2), np.int64))
        seeds = [(seed, item, offset) for item, own in enumerate(words) for offset, seed in
                 enumerate(found.codes(own, min(SEED_WORDS, len(own))).tolist())]
        table = np.array(sorted(seeds), np.int64).reshape(-1, 3)
        found.seeds, found.places = table[:, 0].copy(), table[:, 1:].copy()
        return found

    def codes(self, words: np.ndarray, size: int = SEED_WORDS) -> np.ndarray:
        """A number for every run of ``size`` words; -1 where a word is in no item."""
        base, count = len(self.numbers) + 1, len(words) - size + 1
        if count <= 0:
            return np.empty(0, np.int64)
        code, known = np.zeros(count, np.int64), np.ones(count, bool)
        for i in range(size):
            part = words[i:i + count]
            code = code * base + part + 1
            known &= part >= 0
        return np.where(known, code, -1)

    def candidates(self, text: str | None, least: float) -> Iterator[tuple[int, int, np.ndarray]]:
        """(item, start, words from there) wherever an item can reach the score ``least``."""
        found = words_of(text)
        words = np.fromiter(map(self.numbers.get, found, repeat(-1)), np.int64, len(found))
        hits = []
        for size in np.unique(np.minimum(self.lengths, SEED_WORDS)).tolist():
            code = self.codes(words, size)
            at = np.flatnonzero(code >= 0)
            first, last = (np.searchsorted(self.seeds, code[at], side) for side in ("left", "right"))
            item, offset = self.places[_ranges(first, last - first)].T
            # Hits along one copy start near the same word and share a window.
            step = (np.repeat(at, last - first) - offset) // (self.lengths[item] // 2 + 1)
            hits.append(np.stack([item, step], axis=1))
        met = np.concatenate(hits) if hits else np.empty((0, 2), np.int64)
        if not len(met):
            return
        span = len(words) + int(self.lengths.max()) + 1  # steps are above -span and below span
        item, step = np.divmod(np.unique(met[:, 0] * 2 * span + met[:, 1] + span), 2 * span)
        half = self.lengths[item] // 2
        start = np.maximum(0, (step - span) * (half + 1) - half)
        end = np.minimum(len(words), start + 5 * self.lengths[item] // 2 + 2)
        order = np.sort(words * (len(words) + 1) + np.arange(len(words)))  # by word, then place
        for i in range(0, len(item), PLACES_AT_ONCE):
            part = slice(i, i + PLACES_AT_ONCE)
            enough = self._common(item[part], start[part], end[part], order) >= (
                least * self.lengths[item[part]] - 1e-9)
            for n in (np.flatnonzero(enough) + i).tolist():
                yield int(item[n]), int(start[n]), words[start[n]:end[n]]

    def _common(self, item: np.ndarray, start: np.ndarray, end: np.ndarray,
                order: np.ndarray) -> np.ndarray:
        """How many words each item shares with the text from ``start`` to ``end``."""
        sizes = self.lengths[item]
        word = np.concatenate([self.words[i] for i in item]) * (len(order) + 1)
        again = np.concatenate([self.repeats[i] for i in item])
        at = np.searchsorted(order, word + np.repeat(start, sizes)) + again
        inside = order[np.minimum(at, len(order) - 1)] < word + np.repeat(end, sizes)
        return np.add.reduceat(inside & (at < len(order)), np.cumsum(sizes) - sizes, dtype=np.int64)


def _ranges(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as ``counts`` says, one after the other."""
    return np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)


def align(items: list[np.ndarray], windows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its window: the sum, and where it ends."""
    rows, columns = max(map(len, items)), max(map(len, windows))
    item = np.full((len(items), rows), -2, np.int64)
    window = np.full((len(items), columns), -1, np.int64)
    for n, (a, b) in enumerate(zip(items, windows)):
        item[n, :len(a)], window[n, :len(b)] = a, b
    steps = np.arange(columns, dtype=np.int32)
    before = np.zeros((len(items), columns + 1), np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for row in range(rows):
        same = np.where(window == item[:, row, None], 1, -1)
        here = np.maximum(np.maximum(before[:, :-1] + same, before[:, 1:] - 1), 0)
        here = np.maximum.accumulate(here + steps, axis=1) - steps  # words left out of the item
        at = here.argmax(axis=1)
        top = here[np.arange(len(items)), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
        before[:, 1:] = here
    return best, end


def _matches(texts: list[str | None], items: Items, least: float) -> list[list[dict]]:
    """For each text the items found in it, with score and place."""
    candidates = [(row, *found) for row, text in enumerate(texts)
                  for found in items.candidates(text, least)]
    candidates.sort(key=lambda x: len(x[3]))
    best: list[dict] = [{} for _ in texts]
    for i in range(0, len(candidates), PAIRS_AT_ONCE):
        part = candidates[i:i + PAIRS_AT_ONCE]
        sums, ends = align([items.words[x[1]] for x in part], [x[3] for x in part])
        for (row, item, start, _), total, end in zip(part, sums.tolist(), ends.tolist()):
            score = total / len(items.words[item])
            if score >= least and score > best[row].get(item, (0, 0))[0]:
                best[row][item] = (score, start + end + 1)
    return [[{"item_id": items.ids[i], "score": s, "end_word": e}
             for i, (s, e) in sorted(own.items())] for own in best]


def find_leaks(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
               least_score: float = LEAST_SCORE, text_column: str = "text") -> DataFrame:
    """``docs`` with ``leaks``: the benchmark items (item_id, text) found in the text.

    Each has its item_id, score (above 0, at most 1) and the number of the word
    where it ends. An existing column ``leaks`` is replaced.
    """
    item_type = benchmark.schema["item_id"].dataType
    kind = f"array<struct<item_id: {item_type.simpleString()}, score: double, end_word: long>>"
    found = docs.drop("leaks").withColumn("leaks", F.array().cast(kind))
    schema = StructType([*docs.drop("leaks").schema, *StructType.fromDDL(f"leaks {kind}")])
    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    numbered = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for block in range(blocks):
        rows = benchmark.where(numbered == block).select("item_id", "text").collect()
        items = spark.sparkContext.broadcast(Items.read(sorted(rows, key=repr)))

        def match(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, text_column):
                fresh = _matches(batch[text_column].to_pylist(), items.value, least_score)
                leaks = [a + b for a, b in zip(batch["leaks"].to_pylist(), fresh)]
                yield batch.set_column(batch.schema.get_field_index("leaks"), "leaks",
                                       pa.array(leaks, batch.schema.field("leaks").type))

        found = found.mapInArrow(match, schema)
    return found


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with item, score and place."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_leaks(spark, docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("leaks"))
