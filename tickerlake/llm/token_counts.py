"""How many tokens a text has, without keeping the tokens.

Pre-tokens that a task has not met yet are merged together, as ragged numpy
arrays (see ``bpe``), and only the number of symbols left is kept. The counts
already known are a cache of at most KNOWN_CHUNKS entries per task, emptied when
full, which bounds memory and never changes a count.

Defined results: a NULL text counts as empty and has 0 tokens; repeated rows
and NULL ids are returned as they are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm.bpe import Splitter, Vocabulary
from tickerlake.llm.tables import read_table, slices

KNOWN_CHUNKS = 500_000
CONTEXT_TOKENS = 512


def count_tokens(spark: SparkSession, docs: DataFrame, vocabulary: Vocabulary,
                 text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens``, replacing columns of these names."""
    kept = docs.drop("n_bytes", "n_tokens")
    sent = spark.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sent.value
        splitter = Splitter(vocabulary)
        known: dict[str, int] = {}
        for batch in slices(batches, text_column):
            chunks = [splitter.chunks(t.as_py() or "") for t in batch[text_column]]
            if len(known) > KNOWN_CHUNKS:
                known.clear()
            fresh = list(set().union(*chunks).difference(known))
            pieces, sizes = splitter.split_all(fresh)
            distinct = list(set(pieces).difference(vocabulary.added))
            counts = dict.fromkeys(vocabulary.added, 1)
            counts.update(zip(distinct, vocabulary.merge(
                [p.encode() for p in distinct])[1].tolist()))
            ends = np.cumsum([0, *map(counts.__getitem__, pieces)])[np.cumsum([0, *sizes])]
            known.update(zip(fresh, np.diff(ends).tolist()))
            totals = np.fromiter((sum(map(known.__getitem__, p)) for p in chunks), np.int64)
            n_bytes = pc.binary_length(batch[text_column]).fill_null(0).cast(pa.int64())
            yield pa.record_batch([*batch.columns, n_bytes, pa.array(totals)],
                                  names=[*batch.schema.names, "n_bytes", "n_tokens"])

    added = StructType.fromDDL("n_bytes long, n_tokens long")
    return kept.mapInArrow(run, StructType([*kept.schema, *added]))


def document_token_counts(spark: SparkSession, folder: str,
                          tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of CONTEXT_TOKENS.

    ``tokenizers`` is the folder of vocabulary files, by default TOKENIZER_DIR.
    """
    vocabulary = Vocabulary.read(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"],
                                              "byte_bpe_50k.json"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (count_tokens(spark, docs, vocabulary)
            .select("doc_id", "n_bytes", "n_tokens",
                    (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")))
