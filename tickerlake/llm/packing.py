"""Training sequences without padding that never cross documents.

Each document's tokens are cut into pieces whose lengths are powers of two: as many of
the longest as fit, then one for every binary digit of the rest. A piece is a sequence of
its own. Pieces of equal length form a bucket, so a batch drawn from one bucket needs no
padding. Sequence ids keep a bucket together: they hold the length's exponent, then the
task and the piece's number in it.

The vocabulary must be one of lower-case words with marked ends, whose tokenizer drops white
space. Each distinct word of a batch is tokenized once.

Defined results: a NULL or empty text has only the end token; repeated rows and NULL ids are
packed like any others; an empty table gives no pieces. Very long texts need memory for
their own tokens only.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tickerlake.llm.bpe import Vocabulary, byte_characters
from tickerlake.llm.tables import ragged, read_table, slices

LONGEST = 4096
END_ID = 2
KNOWN_PARTS = 1_000_000  # a worker that remembers more forgets them all
END_BYTE = b"\xff"  # occurs in no UTF-8 text

# What the tokenizer does to each Latin-1 character: its lower case, and where it splits.
SIGN, LETTER, DIGIT, SPACE = range(1, 5)
LATIN = list(map(chr, range(256)))
LOWER = np.array([ord(c.lower()) for c in LATIN], np.uint8)
KINDS = np.array([LETTER if c.isalpha() else DIGIT if c.isnumeric() else
                  SPACE if c in "\t\n\v\f\r \x85\xa0" else SIGN for c in LATIN])


def word_merges(vocabulary: str) -> Vocabulary:
    """The merges of a vocabulary (JSON text) that marks the ends of words.

    There a word's last byte has a symbol of its own. Here every word ends in END_BYTE,
    and the first merges join it to the byte before.
    """
    model = json.loads(vocabulary)["model"]
    ids, suffix = model["vocab"], model["end_of_word_suffix"]
    letters = sorted(byte_characters().items(), key=lambda item: item[1])
    end = 1 + max(ids.values())
    byte_ids = np.array([ids[c] for c, _ in letters])
    merges = [(ids[c], end, ids[c + suffix]) for c, _ in letters]
    byte_ids[END_BYTE[0]] = end
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merges.append((ids[left], ids[right], ids[left + right]))
    left, right, merged = np.array(merges, np.int64).T
    keys = left << 32 | right
    order = np.argsort(keys)
    return Vocabulary([], byte_ids, keys[order], order, merged, {}, "")


def to_list(array: pa.Array) -> list:
    return array.to_numpy(zero_copy_only=False).tolist()  # several times as fast as to_pylist


def split_words(words: list[str]) -> tuple[pa.StringArray, np.ndarray]:
    """The lower-case parts of Latin-1 words end to end, and how many each word has.

    Parts are runs of letters, single digits and runs of other signs.
    """
    characters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    kinds = KINDS[characters]
    opens = (np.diff(owner, prepend=-1) != 0) | (np.diff(kinds, prepend=0) != 0) | (kinds == DIGIT)
    starts = np.flatnonzero(opens)
    lowered = LOWER[characters].tobytes().decode("latin-1").encode()
    offsets = np.concatenate([[0], np.cumsum(1 + (characters > 127))])  # in UTF-8
    ends = np.append(offsets[starts], offsets[-1]).astype(np.int32)
    parts = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(lowered))
    kept = kinds[starts] != SPACE
    return parts.filter(pa.array(kept)), np.bincount(owner[starts][kept], minlength=len(words))


class WordTokens:
    """The token ids of words; their parts are remembered between batches and tasks.

    Words of Latin-1 characters need no normalisation but lower case, so they are split
    and merged together. The tokenizer itself takes all others and those with an
    apostrophe or the first sign of a special token.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.merges = word_merges(vocabulary)
        first = {t["content"][0] for t in json.loads(vocabulary)["added_tokens"]}
        self.unusual = f"[{re.escape(''.join(sorted(first | {chr(39)})))}]|[^\\x00-\\x{{ff}}]"
        self.known: dict[bytes, bytes] = {}

    def _merged(self, parts: list[bytes]) -> list[bytes]:
        if len(self.known) > KNOWN_PARTS:
            self.known.clear()
        fresh = [p for p in parts if p not in self.known]
        ids, sizes = self.merges.merge([p + END_BYTE for p in fresh])
        merged, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        self.known.update((p, merged[a:b]) for p, a, b in zip(fresh, [0, *ends], ends))
        return list(map(self.known.__getitem__, parts))

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and how many each word has."""
        unusual = pc.match_substring_regex(words, self.unusual)
        parts, counts = split_words(to_list(words.filter(pc.invert(unusual))))
        coded = parts.dictionary_encode()
        others = self.tokenizer.encode_batch_fast(to_list(words.filter(unusual)),
                                                  add_special_tokens=False)
        units = [*self._merged(to_list(coded.dictionary.cast(pa.binary()))),
                 *(np.array(e.ids, "<u4").tobytes() for e in others)]
        # Every word is a row of units: its parts, or itself if it is unusual.
        per_word = np.ones(len(words), np.int64)
        usual = ~unusual.to_numpy(zero_copy_only=False)
        per_word[usual] = counts
        starts = np.cumsum(per_word) - per_word
        row = np.zeros(per_word.sum(), np.int64)
        row[ragged(starts[usual], counts)] = coded.indices.to_numpy()
        row[starts[~usual]] = len(coded.dictionary) + np.arange(len(others))
        sizes = np.fromiter(map(len, units), np.int64, len(units)) // 4
        ids = np.frombuffer(b"".join(map(units.__getitem__, row.tolist())), "<u4")
        ends = np.concatenate([[0], np.cumsum(sizes[row])])
        return ids, ends[starts + per_word] - ends[starts]


@lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    return WordTokens(vocabulary)


def encode(texts: pa.Array, words: WordTokens, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each followed by ``end_id``, and how many each text has."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    per_text = pc.list_value_length(split).to_numpy()
    coded = pc.list_flatten(split).dictionary_encode()
    ids, sizes = words.look_up(coded.dictionary)
    # The end token is one more word after the last of each text.
    ids, sizes = np.append(ids, np.uint32(end_id)), np.append(sizes, 1)
    codes = np.insert(coded.indices.to_numpy(), np.cumsum(per_text), len(sizes) - 1)
    starts, counts = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
    totals = np.cumsum(counts)[np.cumsum(per_text + 1) - 1] if len(codes) else np.zeros(0, np.int64)
    return ids[ragged(starts, counts)], np.diff(totals, prepend=0)


def binary_pieces(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, exponent) of every piece, in order, for documents of so many ``tokens``."""
    exponents = np.arange(longest.bit_length() - 1, -1, -1)
    counts = tokens[:, None] >> exponents & 1
    counts[:, 0] = tokens // longest
    document, level = np.nonzero(counts)
    repeats = counts[document, level]
    return np.repeat(document, repeats), np.repeat(exponents[level], repeats)


def pack(spark: SparkSession, docs: DataFrame, vocabulary_file: str, end_id: int = END_ID,
         longest: int = LONGEST, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of all documents, each a sequence of its own.

    Columns: doc_id, start (of the piece in its document), length, doc_tokens,
    sequence_id, offset (always 0) and ids, little-endian 32-bit numbers. ``longest``
    is a power of two. Read ``docs`` from stored tables: sequence ids follow the order
    of its rows.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")
    sent = spark.sparkContext.broadcast(Path(vocabulary_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(sent.value)
        task = TaskContext.get().partitionId()
        made = np.zeros(longest.bit_length(), np.int64)
        for batch in slices(batches, "text"):
            ids, tokens = encode(batch["text"], words, end_id)
            document, exponent = binary_pieces(tokens, longest)
            length = 1 << exponent
            ends = np.cumsum(length)
            start = ends - length - (np.cumsum(tokens) - tokens)[document]
            number = np.zeros(len(length), np.int64)
            for level in np.unique(exponent):
                at = exponent == level
                number[at] = made[level] + np.arange(at.sum())
                made[level] += at.sum()
            offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(length), [
                None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            yield pa.record_batch(
                [batch["doc_id"].take(pa.array(document)), start, length, tokens[document],
                 exponent << 57 | task << 31 | number, np.zeros(len(length), np.int64), packed],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    named = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    return named.mapInArrow(run, StructType([named.schema["doc_id"], *StructType.fromDDL(
        "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")]))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(spark, read_table(spark, folder, "documents"), vocabulary)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
