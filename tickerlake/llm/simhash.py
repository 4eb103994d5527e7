"""Near-duplicate documents by SimHash, compared exactly tile by tile.

A document's 64-bit fingerprint takes the majority of every bit over the hashes
of its word shingles. Documents are linked when their fingerprints differ in at
most ``radius`` bits; a group is all that can be reached over links.

Equal fingerprints are joined first. The distinct ones are sorted by population
count (the number of set bits) and cut into tiles of at most ``tile_rows``. Two
fingerprints differ in at least as many bits as their population counts do, so
only tiles whose ranges come within ``radius`` of each other meet; they are
compared whole with numpy exclusive-or and bit counts. The comparison is exact
and its work grows with the square of the number of distinct fingerprints,
spread over tasks of bounded memory. A tile keeps the groups found inside it
and a tile pair returns one link per pair of those groups, so large groups of
near copies never expand into all their pairs.

Defined results: a NULL or blank text has fingerprint zero, linked like any
other; a NULL id takes part but never names a group that has another id;
repeated rows are all returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickerlake.llm.tables import read_table, slices
from tickerlake.operators.components import connected_components
from tickerlake.session import work_folder
from tickerlake.sources import sinks

HASH_SEED = 42
TILE_ROWS = 16_384
BLOCK_ROWS = 128


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the word shingles of a text, as an unsigned 64-bit number."""
    tokens = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII spaces
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, fingerprint long) of every row; the long holds the 64 bits."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = np.array([fingerprint(t.as_py(), words) for t in batch["text"]], np.uint64)
            yield pa.record_batch([batch["id"], pa.array(prints.view(np.int64))],
                                  names=["id", "fingerprint"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, fingerprint long")


class _Groups:
    """Labels of the members of one comparison, merged as links are found."""

    def __init__(self, labels: np.ndarray):
        self.labels = labels
        self.merged: list[tuple[int, int]] = []

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            a, b = self.labels[left], self.labels[right]
            apart = a != b
            if not apart.any():
                return
            left, right = left[apart], right[apart]
            low, high = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
            # Every label joins the least label it met; the others follow in the next turn.
            target = np.arange(len(self.labels))
            np.minimum.at(target, high, low)
            self.merged += [(int(x), int(target[x])) for x in np.unique(high)]
            while (further := target[target] != target).any():
                target[further] = target[target[further]]
            self.labels = target[self.labels]


def _compare(left: np.ndarray, right: np.ndarray, groups: _Groups, offset: int,
             radius: int) -> None:
    """Link members of two sorted tiles; ``offset`` is where the right one starts."""
    counts = np.bitwise_count(right).astype(np.int16)
    for start in range(0, len(left), BLOCK_ROWS):
        block = left[start:start + BLOCK_ROWS]
        own = np.bitwise_count(block).astype(np.int16)
        low = np.searchsorted(counts, own.min() - radius, "left")
        high = np.searchsorted(counts, own.max() + radius, "right")
        if offset == 0:
            low = max(low, start)  # inside one tile every pair is met once
        if low >= high:
            continue
        near = np.bitwise_count(block[:, None] ^ right[None, low:high]) <= radius
        rows, columns = np.divmod(np.flatnonzero(near), high - low)
        groups.link(rows + start, columns + offset + low)


def _tiles(partition: Iterator[pa.RecordBatch], tile_rows: int,
           radius: int) -> Iterator[pa.RecordBatch]:
    """Cut one sorted partition into tiles, each with the groups inside it."""
    rest = np.empty(0, np.uint64)

    def made(prints: np.ndarray) -> pa.RecordBatch:
        groups = _Groups(np.arange(len(prints)))
        _compare(prints, prints, groups, 0, radius)
        counts = np.bitwise_count(prints)
        return pa.record_batch(
            [pa.array([int(prints[0].view(np.int64))]), pa.array([int(counts.min())], pa.int32()),
             pa.array([int(counts.max())], pa.int32()), pa.array([prints.tobytes()]),
             pa.array([groups.labels.astype(np.int32).tobytes()])],
            names=["tile", "low", "high", "prints", "labels"])

    for batch in partition:
        rest = np.concatenate([rest, batch["fingerprint"].to_numpy().view(np.uint64)])
        while len(rest) >= tile_rows:
            yield made(rest[:tile_rows])
            rest = rest[tile_rows:]
    if len(rest):
        yield made(rest)


def _links(names: np.ndarray, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(names[ends[:, 0]]), pa.array(names[ends[:, 1]])],
                           names=["a", "b"])


def _inner_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for prints, labels in zip(batch["prints"], batch["labels"]):
            names, own = np.frombuffer(prints.as_py(), np.int64), np.frombuffer(
                labels.as_py(), np.int32)
            moved = np.flatnonzero(own != np.arange(len(own)))
            yield _links(names, list(zip(moved, own[moved])))


def link_fingerprints(spark: SparkSession, distinct: DataFrame, work: str, radius: int,
                      tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links (a, b) that connect every group of ``distinct`` fingerprints.

    Fingerprints at most ``radius`` bits apart end up connected, others not.
    """
    count = F.bit_count("fingerprint")
    tile_count = max(1, -(-distinct.count() // tile_rows))
    tiles = (distinct.repartitionByRange(tile_count, count, "fingerprint")
             .sortWithinPartitions(count, "fingerprint")
             .mapInArrow(lambda part: _tiles(part, tile_rows, radius),
                         "tile long, low int, high int, prints binary, labels binary"))
    tiles = sinks.materialize(spark, tiles, f"{work}/tiles")

    def reach(name: str, more: int) -> DataFrame:
        ranges = tiles.select(F.col("tile").alias(name), F.explode(
            F.sequence("low", F.col("high") + more)).alias("bits"))
        return ranges

    # Tiles meet over the population counts that they share, widened by the radius.
    pairs = (reach("left", radius).join(reach("right", radius), "bits")
             .where("left < right").select("left", "right").distinct())

    def side(name: str) -> DataFrame:
        return tiles.select(F.col("tile").alias(name), F.struct("prints", "labels").alias(
            f"{name}_tile"))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one, two = batch["left_tile"][row].as_py(), batch["right_tile"][row].as_py()
                left, right = (np.frombuffer(x["prints"], np.uint64) for x in (one, two))
                start = len(left)
                groups = _Groups(np.concatenate([
                    np.frombuffer(one["labels"], np.int32),
                    np.frombuffer(two["labels"], np.int32) + start]).astype(np.int64))
                _compare(left, right, groups, start, radius)
                yield _links(np.concatenate([left, right]).view(np.int64), groups.merged)

    met = pairs.join(side("left"), "left").join(side("right"), "right")
    cores = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    between = (met.repartition(cores, "left", "right").select("left_tile", "right_tile")
               .mapInArrow(across, "a long, b long"))
    return tiles.select("prints", "labels").mapInArrow(_inner_links, "a long, b long").union(
        between)


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 3, radius: int = 3,
                    id_column: str = "doc_id", text_column: str = "text",
                    tile_rows: int = TILE_ROWS) -> DataFrame:
    """(id, fingerprint long, component_id) of every row of ``docs``.

    ``component_id`` is the least id whose document can be reached over links.
    """
    work = work_folder(spark, "simhash")
    prints = sinks.materialize(spark, fingerprints(docs, words, id_column, text_column),
                               f"{work}/fingerprints")
    distinct = sinks.materialize(
        spark, prints.groupBy("fingerprint").agg(F.min("id").alias("least")), f"{work}/distinct")
    links = link_fingerprints(spark, distinct.select("fingerprint"), work, radius, tile_rows)
    groups = connected_components(spark, links, f"{work}/groups")
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = sinks.materialize(spark, named.select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")),
        f"{work}/named")
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group."""
    found = near_duplicates(spark, read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"), "component_id")
