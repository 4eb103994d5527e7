"""A training corpus from raw documents, in five stages.

Each stage reads what the one before it wrote and returns the documents it
keeps, with all their columns; the last one returns their tokens. Columns that
``documents`` may have besides ``doc_id`` and ``text`` pass through, whatever
their names. NULL ids, NULL texts and repeated rows are allowed everywhere, and
an empty table gives an empty table.

``run(spark, folder)`` applies all stages to the ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import codec, decontaminate, language, line_dedup, simhash
from tickerlake.llm.tables import read_table
from tickerlake.session import work_folder
from tickerlake.sources import sinks


def _packed(docs: DataFrame) -> DataFrame:
    """The text, and all other columns in one, so that no added column clashes."""
    return docs.select("text", F.struct(F.lit(0).alias("_"), *(
        F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("rest"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c)
                           for c in docs.columns))


def _numbered(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """Packed documents with ``place``, unique per row and ordered by id, NULL ids last."""
    place = F.struct(F.col("rest.doc_id").isNull().alias("unnamed"),
                     F.col("rest.doc_id").alias("doc_id"),
                     F.monotonically_increasing_id().alias("row"))
    return sinks.materialize(spark, _packed(docs).withColumn("place", place),
                             work_folder(spark, name))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language can be told; ``lang`` labels teach the model.

    Documents without a letter go; so do all when not one has a label.
    """
    found = language.detect(spark, _packed(docs), language.learn(docs.select("lang", "text")))
    return _unpacked(found.where(F.col("lang_pred") != language.UNDETERMINED), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal or similar lines in the whole corpus.

    Documents that lose their last line that isn't blank go; ``n_chars`` follows
    the text.
    """
    rows = _numbered(spark, docs, "corpus_lines")
    judged = line_dedup.repeated_lines(spark, rows, id_column="place")
    dropped = judged.where(~F.col("kept")).groupBy(F.col("place.row").alias("row")).agg(
        F.collect_set("line_no").alias("dropped"))
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, n: ~F.array_contains(
        "dropped", n)), "\n")
    joined = rows.withColumn("row", F.col("place.row")).join(dropped, "row", "left")
    kept = joined.withColumn("text", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(left))
    kept = _unpacked(kept.where(F.col("dropped").isNull() | F.col("text").rlike(r"\S")), docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    rows = _numbered(spark, docs, "corpus_documents")
    groups = simhash.near_duplicates(spark, rows, words=3, radius=3, id_column="place")
    first = groups.where(F.col("place") == F.col("component_id")).select(
        F.col("place.row").alias("row"))
    kept = rows.withColumn("row", F.col("place.row")).join(first, "row", "left_semi")
    return _unpacked(kept, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that contain no item of the folder's ``benchmark``."""
    found = decontaminate.find_leaks(spark, _packed(docs), read_table(spark, folder, "benchmark"))
    return _unpacked(found.where(F.size("leaks") == 0), docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids, decoded): the tokens of every document, and the text they stand for."""
    return codec.round_trip(spark, docs)


STAGES = [
    ("language identification", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored before the next stage."""
    docs = read_table(spark, folder, "documents")
    work = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = sinks.materialize(spark, stage(spark, docs, folder), f"{work}/stage-{number}")
    return docs
