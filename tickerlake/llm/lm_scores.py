"""Text probabilities from an interpolated bigram model.

The chance of a word mixes three estimates: its share after the word before it,
its share of all words, and an equal share for every word type. How much each
counts depends on how often the context was seen, in steps of powers of two.
Expectation-maximisation learns these weights on documents whose counts are
deleted from the estimates; scoring then uses all training counts.

The model is never gathered in one place. A task packs the words of a few million
tokens into a block, lists the distinct words and word pairs in it with their
counts, and sends each list, cut by hash range, to the reducer of its range. The
reducer adds up the corpus counts and answers every block in the order of its
request, so answers need no keys. A pair occurs once per block at most, however
frequent it is. Blocks then meet their answers and are scored.

Words are lower-cased (A-Z) runs without ASCII white space; an end token closes
each text and is the context of the first word. Words are named by 64-bit hashes.

Defined results: a NULL text is an empty one, with only the end token; rows with a
NULL id are held out; without training rows every count is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickerlake.llm.tables import fold, read_table, slices
from tickerlake.session import work_folder
from tickerlake.sources import sinks

BLOCK_TOKENS = 2_000_000
RANGE_TOKENS = 4_000_000  # whose pairs one reducer adds up
STEPS_PER_UNIT = 8  # of the natural logarithm, by which held-out chances are binned
SETTLED = 1e-6
HELD_OUT, TRAINING, DELETED = 0, 1, 2
_ZSTD = pa.Codec("zstd", compression_level=1)


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, equal places together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + _ZSTD.compress(planes, asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(_ZSTD.decompress(data[8:], size * width, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).reshape(-1).view(kind)


def _blocks(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Documents (id, part, text) packed into blocks of about BLOCK_TOKENS tokens."""
    made = held = 0
    ids, parts, sizes, tokens, numbers = [], [], [], [], {b"": 0}

    def block() -> pa.RecordBatch:
        hashes = np.fromiter(map(xxh64_intdigest, numbers), np.uint64, len(numbers))
        name = TaskContext.get().partitionId() << 32 | made
        return pa.record_batch(
            [pa.array([name]), pa.array([ids], pa.list_(id_type)),
             pa.array([pack(np.array(parts, np.uint8))]), pa.array([pack(np.array(sizes, np.uint32))]),
             pa.array([pack(np.concatenate(tokens))]), pa.array([pack(hashes)])],
            names=["block", "ids", "parts", "sizes", "tokens", "words"])

    for batch in slices(batches, "text"):
        for id_, part, text in zip(batch["id"].to_pylist(), batch["part"].to_pylist(), batch["text"]):
            words = (text.as_py() or "").encode().lower().split()
            words.append(b"")
            for word in set(words).difference(numbers):
                numbers[word] = len(numbers)
            ids.append(id_)
            parts.append(part)
            sizes.append(len(words))
            tokens.append(np.fromiter(map(numbers.__getitem__, words), np.uint32, len(words)))
            held += len(words)
            if held >= BLOCK_TOKENS:
                yield block()
                made, held = made + 1, 0
                ids, parts, sizes, tokens, numbers = [], [], [], [], {b"": 0}
    if ids:
        yield block()


class Block:
    """The tokens of a block, its distinct words and pairs in hash order."""

    def __init__(self, row: dict):
        self.parts, self.sizes = unpack(row["parts"], np.uint8), unpack(row["sizes"], np.uint32)
        self.tokens = unpack(row["tokens"], np.uint32).astype(np.int64)
        hashes = unpack(row["words"], np.uint64)
        self.part = np.repeat(self.parts, self.sizes)
        before = np.concatenate([[0], self.tokens[:-1]])  # an end token opens the next text
        pairs, self.pair = np.unique(before * len(hashes) + self.tokens, return_inverse=True)
        first, second = hashes[pairs // len(hashes)], hashes[pairs % len(hashes)]
        mixed = (first ^ (first >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + second
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        self.before = before
        self.keys = {"word": hashes, "pair": mixed ^ (mixed >> np.uint64(32))}
        self.order = {k: np.argsort(v) for k, v in self.keys.items()}

    def requests(self, kind: str, ranges: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """(range, sorted keys, training count, deleted count) for every hash range."""
        of = self.tokens if kind == "word" else self.pair
        order, keys = self.order[kind], self.keys[kind][self.order[kind]]
        counts = [np.bincount(of[part], minlength=len(keys))[order].astype(np.uint32)
                  for part in (self.part != HELD_OUT, self.part == DELETED)]
        bounds = np.searchsorted(keys >> np.uint64(40), np.arange(ranges + 1) * (2**24 / ranges))
        for number, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if a < b:
                steps = np.diff(keys[a:b], prepend=np.uint64(0))
                yield number, pack(steps), pack(counts[0][a:b]), pack(counts[1][a:b])

    def answered(self, kind: str, answers: list[dict], column: str) -> np.ndarray:
        """Corpus counts of each word or pair of the block, from the ranges' answers."""
        found = np.zeros(len(self.keys[kind]), np.int64)
        own = sorted((a for a in answers if a["kind"] == kind), key=lambda a: a["range"])
        found[self.order[kind]] = np.concatenate([unpack(a[column], np.uint32) for a in own])
        return found


def _answer(table: pa.Table) -> pa.Table:
    """Add up the requests of one hash range and answer each in its own order."""
    keys = [np.cumsum(unpack(k.as_py(), np.uint64), dtype=np.uint64) for k in table["keys"]]
    every, place = np.unique(np.concatenate(keys), return_inverse=True)
    ends = np.cumsum([0, *map(len, keys)])
    columns = {}
    for name in ("seen", "deleted"):
        counts = np.concatenate([unpack(c.as_py(), np.uint32) for c in table[name]])
        total = np.bincount(place, counts, minlength=len(every)).astype(np.uint32)
        columns[name] = [pack(total[place[a:b]]) for a, b in zip(ends[:-1], ends[1:])]
        columns[f"{name}_types"] = [int((total > 0).sum())] * len(keys)
    return pa.table({"block": table["block"], "kind": table["kind"], "range": table["range"],
                     "seen": columns["seen"], "deleted": columns["deleted"],
                     "types": pa.array(columns["seen_types"], pa.int64())})


def _estimates(block: Block, answers: list[dict], deleted: bool, tokens: int, types: int):
    """For every token: its context's bucket, and the three estimates of its chance."""
    word, pair = (block.answered(k, answers, "seen") for k in ("word", "pair"))
    if deleted:
        word, pair = (x - block.answered(k, answers, "deleted")
                      for x, k in ((word, "word"), (pair, "pair")))
    context = word[block.before]
    bucket = np.where(context > 0, 1 + np.log2(np.maximum(context, 1)).astype(np.int64), 0)
    return word, bucket, np.stack([pair[block.pair] / np.maximum(context, 1),
                                   word[block.tokens] / max(tokens, 1),
                                   np.full(len(bucket), 1 / (types + 1))])


def fit_weights(bins: np.ndarray, counts: np.ndarray, even: float) -> np.ndarray:
    """Mixture weights [bucket, estimate] for binned log chances (bucket, pair, word)."""
    weights = np.full((65, 3), 1 / 3)
    chances = np.stack([*np.where(bins[:, 1:] > 0, 0, np.exp(bins[:, 1:] / STEPS_PER_UNIT)).T,
                        np.full(len(bins), even)])
    moved = 1.0
    while moved > SETTLED and len(bins):
        parts = weights[bins[:, 0]].T * chances
        parts *= counts / parts.sum(axis=0)
        sums = np.stack([np.bincount(bins[:, 0], p, minlength=65) for p in parts], axis=1)
        total = sums.sum(axis=1, keepdims=True)
        fresh = np.where(total > 0, sums / np.maximum(total, 1e-300), weights)
        moved, weights = np.abs(fresh - weights).max(), fresh
    # Without a seen context there is nothing to say about pairs.
    weights[0] = np.array([0, *weights[0, 1:]]) / weights[0, 1:].sum()
    return weights


def score(spark: SparkSession, docs: DataFrame, part: str) -> DataFrame:
    """(id, part, n_tokens, n_known, train_tokens, base_score, score) of ``docs`` (id, text).

    ``part`` is an SQL expression: 0 held out, 1 training, 2 training whose counts
    are deleted while the weights are learned. Scores are log10 probabilities;
    ``base_score`` is that of a smoothed word model.
    """
    work = work_folder(spark, "lm_scores")
    id_type = docs.schema["id"].dataType.simpleString()
    arrow_type = docs.select("id").limit(0).toArrow().schema.field("id").type
    blocks = sinks.materialize(spark, docs.selectExpr("id", f"{part} as part", "text").mapInArrow(
        lambda b: _blocks(b, arrow_type), f"block long, ids array<{id_type}>, parts binary, "
        "sizes binary, tokens binary, words binary"), f"{work}/blocks")

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [(unpack(p.as_py(), np.uint8), unpack(s.as_py(), np.uint32).astype(np.int64))
                    for p, s in zip(batch["parts"], batch["sizes"])]
            yield pa.record_batch([pa.array([int(s[p == k].sum()) for p, s in both]) for k in range(3)],
                                  names=["held", "kept", "deleted"])

    held, kept, deleted = (int(x or 0) for x in blocks.select("parts", "sizes").mapInArrow(
        sizes, "held long, kept long, deleted long").groupBy().sum().first())
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                 -(-(held + kept + deleted) // RANGE_TOKENS))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                fields = {n: batch[n][row].as_py() for n in batch.schema.names}
                block = Block(fields)
                for kind in ("word", "pair"):
                    for number, *packed in block.requests(kind, ranges):
                        yield pa.record_batch([pa.array([x]) for x in (
                            fields["block"], kind, number, *packed)],
                            names=["block", "kind", "range", "keys", "seen", "deleted"])

    asked = "block long, kind string, range long, keys binary, seen binary, deleted binary"
    packed = ("block", "parts", "sizes", "tokens", "words")
    answers = blocks.select(*packed).mapInArrow(ask, asked).groupBy("kind", "range").applyInArrow(
        _answer, "block long, kind string, range long, seen binary, deleted binary, types long")
    answers = sinks.materialize(spark, answers, f"{work}/answers")
    types = answers.where("kind = 'word'").groupBy("range").agg(F.max("types").alias("n"))
    types = int(types.agg(F.sum("n")).first()[0] or 0)
    by_block = answers.groupBy("block").agg(F.collect_list(F.struct(
        "kind", "range", "seen", "deleted")).alias("answers"))
    met = blocks.join(by_block, "block")

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block({n: batch[n][row].as_py() for n in packed})
                _, bucket, chances = _estimates(block, batch["answers"][row].as_py(), True, kept, types)
                with np.errstate(divide="ignore"):
                    logs = np.where(chances[:2] > 0, np.rint(np.log(chances[:2]) * STEPS_PER_UNIT), 1)
                chosen = block.part == DELETED
                keys, n = np.unique(np.stack([bucket, *logs.astype(np.int64)])[:, chosen], axis=1,
                                    return_counts=True)
                yield pa.record_batch([*map(pa.array, keys), pa.array(n)],
                                      names=["bucket", "pair", "word", "n"])

    binned = (met.drop("ids").mapInArrow(bins, "bucket long, pair long, word long, n long")
              .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas().to_numpy())
    weights = fit_weights(binned[:, :3], binned[:, 3], 1 / (types + 1))
    total = kept + deleted

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = Block({n: batch[n][row].as_py() for n in packed})
                word, bucket, chances = _estimates(
                    block, batch["answers"][row].as_py(), False, total, types)
                starts = np.cumsum(block.sizes, dtype=np.int64) - block.sizes
                mixed = np.log10((weights[bucket].T * chances).sum(axis=0))
                base = np.log10((word + 0.5) / (total + 0.5 * (types + 1)))[block.tokens]
                known = (word > 0)[block.tokens].astype(np.int64)
                yield pa.record_batch(
                    [batch["ids"][row].values, pa.array(block.parts.astype(np.int32)),
                     pa.array(block.sizes.astype(np.int64)),
                     *(pa.array(np.add.reduceat(x, starts)) for x in (known, base, mixed))],
                    names=["id", "part", "n_tokens", "n_known", "base_score", "score"])

    return met.mapInArrow(scores, f"id {id_type}, part int, n_tokens long, n_known long, "
                                  "base_score double, score double").withColumn(
        "train_tokens", F.lit(total).cast("long"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document; a fifth of them teaches nothing."""
    docs = read_table(spark, folder, "documents").withColumn("fold", fold(F.col("doc_id"), 5))
    scored = score(spark, docs.selectExpr("doc_id as id", "text", "fold"),
                   "case when fold is null or fold = 1 then 0 when fold = 0 then 2 else 1 end")
    return scored.select(F.col("id").alias("doc_id"), (F.col("part") == HELD_OUT).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")
