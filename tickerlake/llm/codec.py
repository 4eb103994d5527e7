"""Byte-pair encoding of whole texts, and decoding back.

One pass counts every word of the corpus, with its space and signs. Those that make up at least
LEXICON_SHARE of it, at most 1 / LEXICON_SHARE in number, are merged once and
compiled into a transducer (see ``lexicon``), a file that Spark hands to every
executor and that its workers map into memory. Encoding looks each word up
there; whatever the lexicon lacks is merged exactly (see ``bpe``), so its size
decides only the speed.

Workers remember what they have met in a cache of about KNOWN_BYTES, emptied when full.

Defined results: a NULL text is encoded as empty, into no ids, and decodes to an
empty text; repeated rows and NULL ids are returned as they are.
"""

from __future__ import annotations

import io
import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm.bpe import Splitter, Vocabulary
from tickerlake.llm.lexicon import Lexicon, compile_words
from tickerlake.llm.tables import read_table, slices
from tickerlake.session import work_folder
from tickerlake.sources import sinks

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

LEXICON_SHARE = 1e-6
KNOWN_BYTES = 100_000_000
ENTRY_BYTES = 200  # what a short word takes in a cache besides its text and ids


def frequent_words(docs: DataFrame, splitter: Splitter, share: float = LEXICON_SHARE,
                    text_column: str = "text") -> list[str]:
    """Words, with their space and signs, that make up at least ``share`` of ``docs``.

    There are at most 1 / ``share`` of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flushed() -> pa.RecordBatch:
            rows = pa.record_batch([pa.array(counts.keys(), pa.string()),
                                    pa.array(counts.values(), pa.int64())], names=["word", "n"])
            counts.clear()
            return rows

        for batch in slices(batches, text_column):
            for text in batch[text_column]:
                counts.update(splitter.chunks(text.as_py() or ""))
            if sum(map(len, counts)) + ENTRY_BYTES * len(counts) > KNOWN_BYTES:
                yield flushed()
        yield flushed()

    work = work_folder(docs.sparkSession, "words")
    counts = sinks.materialize(
        docs.sparkSession, docs.select(text_column).mapInArrow(run, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")), work)
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= share * total).select("word").toPandas()["word"].tolist()


def share_lexicon(spark: SparkSession, words: list[str], vocabulary: Vocabulary) -> str:
    """Compile ``words`` and hand the file to all executors; returns its name."""
    words = [w for w in words if w and w not in vocabulary.added]
    ids = _merged(words, Splitter(vocabulary), vocabulary)
    compiled = compile_words({w.encode(): np.frombuffer(i, np.int32).tolist()
                              for w, i in zip(words, ids)})
    content = io.BytesIO()
    np.save(content, compiled)
    path = f"{work_folder(spark, 'lexicon')}.npy"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    stream.write(bytearray(content.getvalue()))
    stream.close()
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=1)
def _mapped(name: str) -> Lexicon:
    return Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))


def _merged(words: list[str], splitter: Splitter, vocabulary: Vocabulary) -> list[bytes]:
    """The ids of each word as int32 bytes, split and merged exactly."""
    pieces, sizes = splitter.split_all(words)
    distinct = list(set(pieces).difference(vocabulary.added))
    ids, lengths = vocabulary.merge([p.encode() for p in distinct])
    ends, merged = (4 * np.cumsum(lengths)).tolist(), ids.tobytes()
    of = {w: np.int32(i).tobytes() for w, i in vocabulary.added.items()}
    of.update((p, merged[a:b]) for p, a, b in zip(distinct, [0, *ends], ends))
    spelled = list(map(of.__getitem__, pieces))
    ends = np.cumsum(sizes).tolist()
    return [spelled[a] if b - a == 1 else b"".join(spelled[a:b])
            for a, b in zip([0, *ends], ends)]


def _encoder(docs: DataFrame, vocabulary: Vocabulary, text_column: str, lexicon_share: float,
             ) -> Step:
    """Adds ``ids`` to Arrow batches of ``docs``."""
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(vocabulary)
    name = share_lexicon(spark, frequent_words(docs, Splitter(vocabulary), lexicon_share,
                                                text_column), vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, lexicon = sent.value, _mapped(name)
        splitter = Splitter(vocabulary)
        known: dict[str, bytes] = {}
        held = 0
        for batch in slices(batches, text_column):
            chunks = [splitter.chunks(t.as_py() or "") for t in batch[text_column]]
            if held > KNOWN_BYTES:
                known.clear()
                held = 0
            fresh = list(set().union(*chunks).difference(known))
            numbers = lexicon.find([w.encode() for w in fresh])
            held += ENTRY_BYTES * len(fresh) + 2 * sum(map(len, fresh))
            listed = [w for w, n in zip(fresh, numbers.tolist()) if n >= 0]
            known.update(zip(listed, lexicon.ids(numbers[numbers >= 0])))
            unseen = [w for w, n in zip(fresh, numbers.tolist()) if n < 0]
            known.update(zip(unseen, _merged(unseen, splitter, vocabulary)))
            rows = [b"".join(map(known.__getitem__, c)) for c in chunks]
            offsets = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
            values = pa.array(np.frombuffer(b"".join(rows), np.int32))
            yield pa.record_batch(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), values)],
                names=[*batch.schema.names, "ids"])

    return run


def _decoder(spark: SparkSession, vocabulary: Vocabulary) -> Step:
    """Adds ``decoded`` to Arrow batches with ``ids``."""
    sent = spark.sparkContext.broadcast(vocabulary.tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = sent.value.__getitem__
        for whole in batches:
            for batch in (whole.slice(i, 200) for i in range(0, whole.num_rows, 200)):
                texts = [b"".join(map(spelled, ids.values.to_numpy().tolist() if ids.is_valid
                                      else ())).decode("utf-8", "replace") for ids in batch["ids"]]
                yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())],
                                      names=[*batch.schema.names, "decoded"])

    return run


def _with(docs: DataFrame, columns: str) -> StructType:
    return StructType([*docs.schema, *StructType.fromDDL(columns)])


def encode(spark: SparkSession, docs: DataFrame, vocabulary: Vocabulary,
           text_column: str = "text", lexicon_share: float = LEXICON_SHARE) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the text; a column of this name is replaced."""
    kept = docs.drop("ids")
    return kept.mapInArrow(_encoder(kept, vocabulary, text_column, lexicon_share),
                           _with(kept, "ids array<int>"))


def decode(spark: SparkSession, encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``, the text of ``ids``; a column of this name is replaced.

    Bytes that form no character become U+FFFD. NULL ids decode to an empty text.
    """
    kept = encoded.drop("decoded")
    return kept.mapInArrow(_decoder(spark, vocabulary), _with(kept, "decoded string"))


def round_trip(spark: SparkSession, docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded) of every document.

    ``tokenizers`` is the folder of vocabulary files, by default TOKENIZER_DIR.
    """
    vocabulary = Vocabulary.read(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"],
                                              "byte_bpe_50k.json"))
    docs = docs.select("doc_id", "text")
    encoder = _encoder(docs, vocabulary, "text", LEXICON_SHARE)
    decoder = _decoder(spark, vocabulary)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One worker per task: each holds a vocabulary and a cache.
        return decoder(batch.drop_columns("text") for batch in encoder(batches))

    return docs.mapInArrow(both, _with(docs.drop("text"), "ids array<int>, decoded string"))


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the decoded text."""
    rows = round_trip(spark, read_table(spark, folder, "documents"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
